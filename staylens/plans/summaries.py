"""Distinct hotel names per country from stored daily sketches.

Sketches of the same names can be merged, so months (or any other span) come
from the stored days alone, and a new day is one more file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import parse_date

# Size of a sketch as a power of two: about 1% standard error, and exact for a few names.
SKETCH_BITS = 14


def country_days(hotel_weather: DataFrame) -> DataFrame:
    """(country, names, day): one sketch of the hotel names of every country and day."""
    src = hotel_weather.select("country", parse_date("wthr_date").alias("day"), "name")
    return src.groupBy("country", "day").agg(F.hll_sketch_agg("name", SKETCH_BITS).alias("names")).select("country", "names", "day")


def add_days(hotel_weather: DataFrame, store: str) -> None:
    """Add the sketches of the given days to the folder ``store``; files of other days stay as they are.

    A day that is delivered again gets a second sketch, which changes nothing once they are merged.
    """
    country_days(hotel_weather).repartition("day").write.mode("append").partitionBy("day").parquet(store)


def country_months(days: DataFrame) -> DataFrame:
    """(country, month, hotels_approx) from stored daily sketches."""
    merged = days.groupBy("country", F.trunc("day", "month").alias("month")).agg(F.hll_union_agg("names").alias("names"))
    return merged.select("country", "month", F.hll_sketch_estimate("names").alias("hotels_approx"))
