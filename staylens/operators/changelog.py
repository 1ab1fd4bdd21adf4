"""Keyed changelogs: current snapshot and point-in-time lookup.

A changelog holds versions of rows per key; a version whose value fields
are all NULL is a deletion (tombstone).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def all_null(cols: Sequence[str]) -> Column:
    """True when every column in ``cols`` is NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def latest_by_key(
    changelog: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    drop_deleted: bool = True,
) -> DataFrame:
    """The newest version of every key by ``order``; deleted keys are dropped.

    One aggregate with ``max_by`` over a struct, so it is computed with a
    map-side partial aggregate and needs no sort; the whole version is
    carried, so a deletion is never filled in from an older version.
    """
    newest = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    snap = changelog.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col("_v")[v].alias(v) for v in values])
    if drop_deleted:
        snap = snap.where(~all_null(values))
    return snap


def changed_versions(changelog: DataFrame, key: str, ts: str, values: Sequence[str], slice_s: int = 86_400) -> DataFrame:
    """Versions that differ in some value from the version before them; NULL equals NULL.

    Times must be unique per key. As in ``version_intervals``, versions are
    compared within (key, time slice), and the last one of a slice is
    carried on to the key's next slice.
    """
    sliced = changelog.select(
        key, ts, F.struct(*values).alias("_version"), F.floor(F.unix_micros(ts) / F.lit(slice_s * 1_000_000)).alias("_slice")
    )
    before = F.lag("_version").over(Window.partitionBy(key, "_slice").orderBy(ts))
    lasts = sliced.groupBy(key, "_slice").agg(F.max_by("_version", ts).alias("_last"))
    carried = lasts.select(key, "_slice", F.lag("_last").over(Window.partitionBy(key).orderBy("_slice")).alias("_carried"))
    compared = sliced.withColumn("_before", before).join(carried, [key, "_slice"])
    return compared.where(~F.col("_version").eqNullSafe(F.coalesce("_before", "_carried"))).select(key, ts, "_version.*")


def version_intervals(
    changelog: DataFrame,
    key: str,
    ts: str,
    tie: str,
    values: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    slice_s: int = 86_400,
) -> DataFrame:
    """Each version with the half-open time interval during which it is current.

    Versions are ordered by (``ts``, ``tie``); a version is current from its
    own time until the next version's time (open-ended for the last).
    Versions sharing a time get empty intervals except the last of them.

    The next version is found in two steps so that a key with very many
    versions is not ordered in one task: within (key, time slice of
    ``slice_s``), and, for the last version of a slice, the first time of
    the key's next slice that has versions (one row per slice).
    """
    sliced = changelog.select(
        F.col(key), F.col(ts), F.col(tie), *[F.col(v) for v in values],
        F.floor(F.unix_micros(F.col(ts)) / F.lit(slice_s * 1_000_000)).alias("_slice"),
    )
    in_slice = Window.partitionBy(key, "_slice").orderBy(F.col(ts), F.col(tie))
    with_next = sliced.withColumn("_next", F.lead(F.col(ts)).over(in_slice))
    firsts = sliced.groupBy(key, "_slice").agg(F.min(ts).alias("_first"))
    next_slice = firsts.select(
        key, "_slice", F.lead("_first").over(Window.partitionBy(key).orderBy("_slice")).alias("_next_slice_first")
    )
    joined = with_next.join(next_slice, [key, "_slice"], "left")
    return joined.select(
        F.col(key),
        F.col(ts).alias(valid_from),
        F.coalesce(F.col("_next"), F.col("_next_slice_first")).alias(valid_to),
        *[F.col(v) for v in values],
    )


def asof_lookup(
    events: DataFrame,
    event_key: str,
    event_ts: str,
    intervals: DataFrame,
    key: str,
    values: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Attach to every event the values of the version current at the event's time.

    An equi-join on the key with the validity interval as a residual
    condition: every event matches at most one version, and the join never
    emits pairs that fail the interval test.  Events without a version keep
    NULL values; the event count is unchanged.
    """
    right = intervals.select(
        F.col(key).alias("_k"), F.col(valid_from).alias("_from"), F.col(valid_to).alias("_to"),
        *[F.col(v).alias(f"_v_{v}") for v in values],
    )
    cond = (
        (F.col(event_key) == F.col("_k"))
        & (F.col("_from") <= F.col(event_ts))
        & (F.col("_to").isNull() | (F.col(event_ts) < F.col("_to")))
    )
    joined = events.join(right, cond, "left")
    return joined.select(*events.columns, *[F.col(f"_v_{v}").alias(v) for v in values])


# Parts over which the events of one time slice that have no key are spread.
NULL_KEY_SPREAD = 64


def asof_values(
    events: DataFrame,
    event_key: str,
    event_ts: str,
    versions: DataFrame,
    key: str,
    ts: str,
    tie: str,
    values: Sequence[str],
    slice_s: int = 60,
) -> DataFrame:
    """Attach to every event the values of its key's newest version not after the event's time.

    "Newest" orders versions by (``ts``, ``tie``); a version stamped at the
    event's own time counts.  Events whose key or time is NULL, or that
    precede every version of their key, get NULL values; a deletion
    (all value fields NULL) also gives NULL values.  The event count is
    unchanged.

    No event is compared with every version of its key.  Events and
    versions are merged in time order within (key, time slice of
    ``slice_s``), and the newest version so far is carried along; an event
    with no earlier version in its slice takes the last version of the
    key's nearest earlier slice, found on a table with one row per
    (key, slice).  A busy key is thus spread over its slices, and the work
    is a sort, not a product of events and versions.
    """
    micros = F.unix_micros(F.col("_t"))
    ver = versions.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(key).alias("_k"),
        F.col(ts).alias("_t"),
        F.lit(0).alias("_kind"),
        F.col(tie).alias("_tie"),
        F.struct(*[F.col(v) for v in values]).alias("_ver"),
    )
    # Events without a key can match no version; they are spread over NULL_KEY_SPREAD parts instead of one per slice.
    spread = F.when(F.col(event_key).isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in events.columns]), F.lit(NULL_KEY_SPREAD)))
    ev = events.select(
        "*", F.col(event_key).alias("_k"), F.col(event_ts).alias("_t"), F.lit(1).alias("_kind"), F.coalesce(spread, F.lit(0)).alias("_p")
    )
    ver = ver.withColumn("_p", F.lit(0).cast("bigint"))
    merged = ev.unionByName(ver, allowMissingColumns=True).withColumn("_s", F.floor(micros / F.lit(slice_s * 1_000_000)))
    so_far = Window.partitionBy("_k", "_s", "_p").orderBy("_t", "_kind", "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_slice = merged.withColumn("_in", F.last("_ver", ignorenulls=True).over(so_far)).where(F.col("_kind") == 1)

    # Last version of every (key, slice) that has versions, and the slices whose events still need one.
    ver_sliced = ver.withColumn("_s", F.floor(micros / F.lit(slice_s * 1_000_000)))
    last_in_slice = ver_sliced.groupBy("_k", "_s").agg(F.max_by("_ver", F.struct("_t", "_tie")).alias("_lv"))
    needed = in_slice.where(F.col("_in").isNull() & F.col("_k").isNotNull()).select("_k", "_s").distinct()
    # At equal slice the request sorts first, so it only sees versions of earlier slices.
    steps = needed.select("_k", "_s", F.lit(0).alias("_q")).unionByName(
        last_in_slice.select("_k", "_s", F.lit(1).alias("_q"), "_lv"), allowMissingColumns=True
    )
    earlier = Window.partitionBy("_k").orderBy("_s", "_q").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = steps.withColumn("_carry", F.last("_lv", ignorenulls=True).over(earlier)).where(F.col("_q") == 0)
    carry = carry.select("_k", "_s", F.lit(0).cast("bigint").alias("_p"), "_carry")

    joined = in_slice.join(carry, ["_k", "_s", "_p"], "left")
    version = F.coalesce(F.col("_in"), F.col("_carry"))
    return joined.select(*[F.col(c) for c in events.columns], *[version[v].alias(v) for v in values])
