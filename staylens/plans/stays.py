"""Stays derived from booking searches.

Bookings may be re-delivered (identical rows with the same id) and carry
junk dates.  A *stay* is a booking with a hotel and two readable dates, the
check-out not before the check-in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import nights, parse_date


def unique_bookings(bookings: DataFrame, cols: list[str]) -> DataFrame:
    """Project ``cols`` (which must include ``id``) and drop re-delivered copies.

    Copies of a booking are identical, so a distinct over the narrow
    projection equals a de-duplication by id while shuffling only the
    columns the caller needs; the aggregate is partial on the map side.
    """
    return bookings.select(*cols).distinct()


def stays(bookings: DataFrame) -> DataFrame:
    """One row per stay: id, hotel_id, ci, co (DATE), nights."""
    b = unique_bookings(bookings, ["id", "hotel_id", "srch_ci", "srch_co"])
    typed = b.select(
        "id",
        "hotel_id",
        parse_date("srch_ci").alias("ci"),
        parse_date("srch_co").alias("co"),
    )
    return typed.where(
        F.col("hotel_id").isNotNull() & F.col("ci").isNotNull() & F.col("co").isNotNull() & (F.col("co") >= F.col("ci"))
    ).withColumn("nights", nights("ci", "co"))


def long_stays(bookings: DataFrame, min_nights: int = 7) -> DataFrame:
    """Stays of at least ``min_nights`` nights."""
    return stays(bookings).where(F.col("nights") >= min_nights)
