"""Dashboard rollups over windowed tables.

Two shared steps, applied to rows inside a time range ``[start, end)``:

* *top values*: keep the k largest values of a column, optionally within
  each value of a parent column (see ``operators.ranking.top_values``);
* *bucket series*: group a timestamp into fixed, epoch-aligned buckets and
  report every bucket of the range, empty ones with a NULL metric.  The
  bucket spine is generated from the kept keys with ``sequence``, so it is
  built on executors, never on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.ranking import top_values
from staylens.workspace import materialize

# Default dashboard range: the week of click data, in UTC.
DEFAULT_START = dt.datetime(2026, 3, 2)
DEFAULT_END = dt.datetime(2026, 3, 9)


def _ts_literal(value: dt.datetime) -> Column:
    micros = int((value.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def in_range(df: DataFrame, ts: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with ``start <= ts < end`` (UTC)."""
    return df.where((F.col(ts) >= _ts_literal(start)) & (F.col(ts) < _ts_literal(end)))


def reaching(records: DataFrame, ts: str, length_s: int, start: dt.datetime = DEFAULT_START, end: dt.datetime = DEFAULT_END) -> DataFrame:
    """Records that windows of ``length_s`` seconds starting in the range can hold.

    The condition is a plain comparison with constants, so it reaches the
    file scan.
    """
    return in_range(records, ts, start, end + dt.timedelta(seconds=length_s))


def bucket_start(ts: Column, width_s: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_s`` seconds holding ``ts``."""
    width = width_s * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)) * F.lit(width))


def bucket_spine(keys: DataFrame | None, spark_df: DataFrame, start: dt.datetime, end: dt.datetime, width_s: int) -> DataFrame:
    """Every bucket start of ``[start, end)``, crossed with the (few, kept) rows of ``keys``."""
    last = end - dt.timedelta(seconds=width_s)
    buckets = F.explode(F.sequence(_ts_literal(start), _ts_literal(last), F.make_interval(secs=F.lit(width_s))))
    if keys is None:
        return spark_df.sparkSession.range(1).select(buckets.alias("bucket_start"))
    return keys.select("*", buckets.alias("bucket_start"))


def nested_top(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Distinct kept combinations of ``columns``: top k of the first, then of each next within its parents."""
    kept: DataFrame | None = None
    src = df
    for i, column in enumerate(columns):
        parents = list(columns[:i])
        if kept is not None:
            src = src.join(F.broadcast(kept), parents, "left_semi")
        kept = top_values(src, column, k, parents)
    assert kept is not None
    return kept


def bucket_series(
    df: DataFrame,
    ts: str,
    value: str,
    agg: Callable[[Column], Column],
    out: str,
    width_s: int,
    start: dt.datetime = DEFAULT_START,
    end: dt.datetime = DEFAULT_END,
    top: Sequence[str] = (),
    k: int = 10,
) -> DataFrame:
    """Metric per (kept keys, bucket) over ``[start, end)``, every bucket present.

    ``top`` names the nested key columns whose k largest values are kept;
    with no ``top`` there is one series.  Empty buckets carry NULL.
    """
    rows = in_range(df, ts, start, end)
    if top:
        # The rows in range feed the top-value steps and the metric: compute them once.
        rows = materialize(rows)
    keys = nested_top(rows, list(top), k) if top else None
    if keys is not None:
        rows = rows.join(F.broadcast(keys), list(top), "left_semi")
    metric = rows.groupBy(*top, bucket_start(F.col(ts), width_s).alias("bucket_start")).agg(agg(F.col(value)).alias(out))
    spine = bucket_spine(F.broadcast(keys) if keys is not None else None, df, start, end, width_s)
    return spine.join(metric, [*top, "bucket_start"], "left").select(*top, "bucket_start", out)


def series_summary(series: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Min, max, mean, total and latest non-NULL value of each series."""
    present = series.where(F.col(value).isNotNull())
    return present.groupBy(key).agg(
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("avg_value"),
        F.sum(value).alias("total"),
        F.max_by(value, ts).alias("current"),
    )
