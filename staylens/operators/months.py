"""Calendar-month expansion of date ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def months_touched(start: Column, end: Column) -> Column:
    """Array of first days of every month from ``start``'s month through ``end``'s month.

    The count of months comes from ``months_between`` of the two first days
    (always a whole number there, so no rounding is involved), and each
    month is ``add_months`` of the first one. There are none when ``end``
    lies in an earlier month than ``start``.
    """
    first = F.trunc(start, "MM")
    count = F.months_between(F.trunc(end, "MM"), first).cast("int")
    return F.when(count >= 0, F.transform(F.sequence(F.lit(0), count), lambda i: F.add_months(first, i)))


def explode_months(df: DataFrame, start: str, end: str, out: str = "month_start") -> DataFrame:
    """One row per (row, month touched); rows with ``end`` before ``start`` must be removed first.

    This turns the theta join "month between check-in and check-out" into
    a generator, so no month table is joined and nothing is compared pairwise.
    """
    return df.withColumn(out, F.explode(months_touched(F.col(start), F.col(end))))


def month_spine(bounds: DataFrame, low: str, high: str, out: str = "month_start") -> DataFrame:
    """One row per month between the single-row ``bounds``' ``low`` and ``high`` dates."""
    return bounds.select(F.explode(months_touched(F.col(low), F.col(high))).alias(out))
