"""Event-time windows: tumbling, hopping and session.

Windows are aligned to the epoch, half-open ``[start, end)`` and in UTC, so
an event exactly on a boundary falls in the later window.  Every function
accepts a batch or a streaming DataFrame unless noted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _seconds(n: int) -> str:
    return f"{int(n)} seconds"


def windowed_agg(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    length_s: int,
    aggs: Sequence[Column],
    slide_s: int | None = None,
    start_col: str = "event_ts",
    end_col: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Aggregate per (keys, window) and expose the window start as ``start_col``.

    A hopping window (``slide_s`` < ``length_s``) copies each row into
    ``length_s / slide_s`` windows, so callers filter and project first.
    """
    if watermark:
        df = df.withWatermark(ts, watermark)
    slide = _seconds(slide_s) if slide_s else None
    win = F.window(F.col(ts), _seconds(length_s), slide) if slide else F.window(F.col(ts), _seconds(length_s))
    out = df.groupBy(win.alias("_w"), *keys).agg(*aggs)
    cols = [*[F.col(k) for k in keys], F.col("_w.start").alias(start_col)]
    if end_col:
        cols.append(F.col("_w.end").alias(end_col))
    rest = [c for c in out.columns if c not in set(keys) | {"_w"}]
    return out.select(*cols, *[F.col(c) for c in rest])


def hopping_count(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    length_s: int,
    slide_s: int,
    out: str,
    start_col: str = "event_ts",
    watermark: str | None = None,
) -> DataFrame:
    """Rows per (keys, hopping window of ``length_s`` every ``slide_s``), window start as ``start_col``.

    On a batch frame the rows are first counted per (keys, ``slide_s``
    bucket); each bucket count is then copied into the ``length_s /
    slide_s`` windows that contain the bucket and summed.  The copying thus
    applies to one row per key and bucket, not to every event, which
    matters for a busy key.  A streaming frame allows only one
    aggregation, so it uses Spark's hopping window directly.  Both give
    epoch-aligned, half-open windows; ``length_s`` must be a multiple of
    ``slide_s``.
    """
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    if df.isStreaming:
        return windowed_agg(df, keys, ts, length_s, [F.count(F.lit(1)).alias(out)], slide_s=slide_s, start_col=start_col, watermark=watermark)
    step = slide_s * 1_000_000
    per_bucket = df.groupBy(*keys, F.floor(F.unix_micros(F.col(ts)) / F.lit(step)).alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    spread = per_bucket.select(
        *keys, F.explode(F.sequence(F.col("_b") - F.lit(length_s // slide_s - 1), F.col("_b"))).alias("_w"), "_n"
    )
    counted = spread.groupBy(*keys, "_w").agg(F.sum("_n").alias(out))
    return counted.select(*keys, F.timestamp_micros(F.col("_w") * F.lit(step)).alias(start_col), F.col(out))


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_s: int,
    sum_cols: Sequence[str] = (),
    slice_s: int = 60,
) -> DataFrame:
    """Sessions per key: events at most ``gap_s`` apart share a session (batch only).

    Returns keys, ``session_start``, ``session_end`` (time of the first and
    last event), ``events`` and ``sum_<c>`` for every column in ``sum_cols``.

    Runs in two aggregation stages so that one very active key cannot pin
    all its events on one task:

    1. sessions within (key, time slice of ``slice_s``): the shuffle is keyed
       by the slice too, so a hot key spreads over many tasks, and each
       slice collapses to a few partial sessions;
    2. partial sessions merge per key with a dynamic session gap covering
       each partial's own span plus ``gap_s``.  A key has at most one
       partial per slice boundary plus one per session, far fewer than its
       events.

    A slice of one minute keeps the largest stage-1 group to one minute of
    the busiest key's events, while a quiet key's session crosses few slice
    boundaries and so yields few partials.
    """
    micros = F.unix_micros(F.col(ts))
    sliced = df.withColumn("_slice", F.floor(micros / F.lit(slice_s * 1_000_000)))
    partial_aggs = [
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.count(F.lit(1)).alias("_events"),
        *[F.sum(c).alias(f"_sum_{c}") for c in sum_cols],
    ]
    partial = sliced.groupBy(*keys, "_slice", F.session_window(F.col(ts), _seconds(gap_s))).agg(*partial_aggs)
    span_s = (F.unix_micros(F.col("_last")) - F.unix_micros(F.col("_first"))) / F.lit(1_000_000) + F.lit(gap_s)
    dyn_gap = F.make_interval(secs=span_s.cast("decimal(18,6)"))
    merged = partial.groupBy(*keys, F.session_window(F.col("_first"), dyn_gap)).agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_events").alias("events"),
        *[F.sum(f"_sum_{c}").alias(f"sum_{c}") for c in sum_cols],
    )
    return merged.select(*keys, "session_start", "session_end", "events", *[f"sum_{c}" for c in sum_cols])
