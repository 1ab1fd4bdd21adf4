"""Keyed changelog topics kept as current-snapshot tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.operators.changelog import all_null

from staylens.streaming.sinks import finish_changelog_tables, start_changelog_tables


def _current(keys: Sequence[str], values: Sequence[str]):
    def current(s: DataFrame) -> DataFrame:
        flat = s.select(*keys, *[F.col("_v")[v].alias(v) for v in values])
        return flat.where(~all_null(values))

    return current


def start_snapshot(
    changelog: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], work_dir: str, name: str
) -> StreamingQuery:
    """Start keeping the current row per key of a streaming changelog as a checkpointed table.

    State is one newest-version struct per key.  A micro-batch writes only
    the keys it changed (update mode); they are folded into the table per
    key, and deletions are removed when the table is built.
    """
    newest = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    state = changelog.groupBy(*keys).agg(newest.alias("_v"))
    return start_changelog_tables(state, work_dir, list(keys), {name: _current(keys, values)})


def finish_snapshot(spark, keys: Sequence[str], values: Sequence[str], work_dir: str, name: str) -> str:
    """Fold the last changes of a stopped snapshot stream into its table; returns the newest table path."""
    return finish_changelog_tables(spark, work_dir, list(keys), {name: _current(keys, values)})[name]


def snapshot_table(changelog: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], work_dir: str, name: str) -> str:
    """``start_snapshot`` and wait until the available input is processed; returns the newest table path."""
    start_snapshot(changelog, keys, order, values, work_dir, name).awaitTermination()
    return finish_snapshot(changelog.sparkSession, keys, values, work_dir, name)
