"""Streaming sinks: keyed tables kept on storage, and time-stamped document export.

All run through ``foreachBatch``.  Each micro-batch is first written to a
folder named after its batch id and the outputs are computed from those
files: a replayed batch overwrites the same folder (idempotent), and the
outputs never re-run the stateful micro-batch plan.

Two ways to keep a table:

* ``start_changelog_tables`` (update mode): a micro-batch writes only the
  rows whose aggregate changed.  Every ``compact_every`` batches, and when
  a run ends, the newest row per key is folded into a compacted state
  version, and the outputs are built from it.  Work per micro-batch
  follows the changes, not the size of the table.
* ``start_to_tables`` (complete mode): every micro-batch rewrites the whole
  result.  Only for small, bounded results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.operators.changelog import latest_by_key
from staylens.workspace import is_complete, subfolders

Outputs = Mapping[str, Callable[[DataFrame], DataFrame]]


def start_to_tables(
    stream: DataFrame,
    work_dir: str,
    outputs: Outputs,
    output_mode: str = "complete",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with an available-now trigger, keeping each output as a versioned Parquet table.

    ``outputs`` maps a table name to a function of the written micro-batch.
    Every micro-batch writes a new version of each table
    (``tables/<name>/batch_id=<n>``); earlier versions are kept, and only a
    replay of the same batch rewrites its own folder.  Starting again with
    the same ``work_dir`` resumes from the checkpoint and only processes
    new input.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_path = f"{work_dir}/batches/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(batch_path)
        written = batch.sparkSession.read.parquet(batch_path)
        for name, build in outputs.items():
            build(written).write.mode("overwrite").parquet(f"{work_dir}/tables/{name}/batch_id={batch_id}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint")
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(availableNow=True).start()


def table_paths(spark, work_dir: str, names) -> dict[str, str]:
    """Newest version of each named table kept under ``work_dir``."""
    return {name: latest_version(spark, f"{work_dir}/tables/{name}") for name in names}


def run_to_tables(
    stream: DataFrame,
    work_dir: str,
    outputs: Outputs,
    output_mode: str = "complete",
    query_name: str | None = None,
) -> dict[str, str]:
    """``start_to_tables``, wait until the available input is processed, return the newest table paths."""
    start_to_tables(stream, work_dir, outputs, output_mode, query_name).awaitTermination()
    return table_paths(stream.sparkSession, work_dir, outputs)


def latest_version(spark, folder: str) -> str:
    """Path of the newest completely written ``batch_id=<n>`` version inside ``folder``.

    A version whose write was cut off (no finished-write marker) is passed
    over; the micro-batch that makes it is replayed when the stream restarts.
    """
    finished = finished_batches(spark, folder)
    if not finished:
        raise FileNotFoundError(f"no table version under {folder}")
    return f"{folder}/batch_id={max(finished)}"


def finished_batches(spark, folder: str) -> list[int]:
    """Ids of the micro-batches whose ``batch_id=<n>`` folder inside ``folder`` was written completely."""
    return [b for b in _batch_ids(spark, folder) if is_complete(spark, f"{folder}/batch_id={b}")]


def _batch_ids(spark, folder: str) -> list[int]:
    return [int(v.split("=", 1)[1]) for v in subfolders(spark, folder) if v.startswith("batch_id=")]


def _newest_compacted(spark, work_dir: str, upto: int | None) -> int | None:
    """Newest batch id (at most ``upto``) whose compacted state was written completely.

    An interrupted compaction leaves no finished-write marker and is passed over, so it is redone.
    """
    for b in sorted(_batch_ids(spark, f"{work_dir}/state"), reverse=True):
        if (upto is None or b <= upto) and is_complete(spark, f"{work_dir}/state/batch_id={b}"):
            return b
    return None


def changed_rows(spark, work_dir: str, keys, upto: int | None = None, state_before: int | None = None) -> DataFrame:
    """Newest row per key from the last compacted state and the change batches after it (up to ``upto``).

    Only the change folders after the compacted state are read, so the work
    of a compaction does not grow with the number of batches already folded.
    With ``state_before`` only a state older than that batch is used.
    """
    newest_allowed = upto if state_before is None else (state_before - 1 if upto is None else min(upto, state_before - 1))
    done = _newest_compacted(spark, work_dir, newest_allowed)
    pending = [
        b for b in _batch_ids(spark, f"{work_dir}/changes") if (done is None or b > done) and (upto is None or b <= upto)
    ]
    parts = []
    if done is not None:
        parts.append(spark.read.parquet(f"{work_dir}/state/batch_id={done}").withColumn("batch_id", F.lit(done)))
    if pending:
        folders = [f"{work_dir}/changes/batch_id={b}" for b in pending]
        parts.append(spark.read.option("basePath", f"{work_dir}/changes").parquet(*folders))
    if not parts:
        raise FileNotFoundError(f"no changes or state under {work_dir}")
    changes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in changes.columns if c not in set(keys) | {"batch_id"}]
    return latest_by_key(changes, list(keys), ["batch_id"], values, drop_deleted=False)


def compact(spark, work_dir: str, keys, outputs: Outputs, upto: int) -> None:
    """Fold the changes up to batch ``upto`` into ``state/batch_id=<upto>`` and rebuild the outputs from it."""
    path = f"{work_dir}/state/batch_id={upto}"
    # A replayed batch may find its own compaction finished: fold from an older state, never read what is rewritten.
    changed_rows(spark, work_dir, keys, upto, state_before=upto).write.mode("overwrite").parquet(path)
    state = spark.read.parquet(path)
    for name, build in outputs.items():
        build(state).write.mode("overwrite").parquet(f"{work_dir}/tables/{name}/batch_id={upto}")


def start_changelog_tables(
    stream: DataFrame,
    work_dir: str,
    keys,
    outputs: Outputs,
    compact_every: int = 10,
    output_mode: str = "update",
    query_name: str | None = None,
    export: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start ``stream`` writing each micro-batch's changed rows, compacted per key every ``compact_every`` batches.

    ``keys`` identify a row of the stream's result (group keys and window
    start).  Changes land in ``changes/batch_id=<n>``; compacted state in
    ``state/batch_id=<n>``; outputs in ``tables/<name>/batch_id=<n>``.
    ``export`` is called with the written changes of every batch and its id.
    Call ``finish_changelog_tables`` after the query stops so the newest
    changes are compacted too.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{work_dir}/changes/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        if export:
            export(batch.sparkSession.read.schema(batch.schema).parquet(path), batch_id)
        if batch_id % compact_every == 0:
            compact(batch.sparkSession, work_dir, keys, outputs, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint")
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(availableNow=True).start()


def finish_changelog_tables(spark, work_dir: str, keys, outputs: Outputs) -> dict[str, str]:
    """Compact the changes not yet folded into state; return the newest path of every output."""
    written = _batch_ids(spark, f"{work_dir}/changes")
    if written and not is_complete(spark, f"{work_dir}/state/batch_id={max(written)}"):
        compact(spark, work_dir, keys, outputs, max(written))
    return table_paths(spark, work_dir, outputs)


def run_changelog_tables(
    stream: DataFrame, work_dir: str, keys, outputs: Outputs, compact_every: int = 10, output_mode: str = "update"
) -> dict[str, str]:
    """``start_changelog_tables``, wait until the available input is processed, compact, return table paths."""
    start_changelog_tables(stream, work_dir, keys, outputs, compact_every, output_mode).awaitTermination()
    return finish_changelog_tables(stream.sparkSession, work_dir, keys, outputs)


def run_append(stream: DataFrame, out_path: str, checkpoint: str, fmt: str = "parquet") -> str:
    """Append a stream to files at ``out_path`` (exactly-once file sink) until input is processed."""
    query = (
        stream.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_path)
    )
    query.awaitTermination()
    return out_path


def document_writer(export_root: str, table: str, ts_col: str = "event_ts") -> Callable[[DataFrame, int], None]:
    """Writes the updates of a windowed table in one micro-batch as JSON documents with ``EVENT_TS`` in epoch ms.

    Documents land in ``<export_root>/table=<table>/batch_id=<n>``, one
    folder per micro-batch, rewritten only when that batch is replayed. The
    newest document of every key gives the table; one whose figures are all
    NULL takes its row back.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select(
            F.to_json(
                F.struct(*[F.col(c) for c in batch.columns if c != ts_col], F.unix_millis(F.col(ts_col)).alias("EVENT_TS")),
                {"ignoreNullFields": "false"},
            ).alias("document")
        )
        docs.write.mode("overwrite").text(f"{export_root}/table={table}/batch_id={batch_id}")

    return write


def start_export(stream: DataFrame, export_root: str, checkpoint: str, table: str, ts_col: str = "event_ts") -> StreamingQuery:
    """Start exporting every update of a windowed table as JSON documents (see ``document_writer``)."""
    write = document_writer(export_root, table, ts_col)
    return stream.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
