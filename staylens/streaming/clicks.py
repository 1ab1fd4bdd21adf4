"""Clickstream on Structured Streaming: decode, enrich, seven windowed tables, document export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.operators.lookup import bounded_broadcast
from staylens.plans import clicks as plan
from staylens.streaming.changelog import finish_snapshot, start_snapshot
from staylens.streaming.sessions import SESSION_KEYS, present, session_changes
from staylens.streaming.sinks import Outputs, document_writer, finish_changelog_tables, run_append, start_changelog_tables, start_export
from staylens.streaming.sources import parquet_stream


ENRICHED_COLUMNS = [*plan.CLICK_COLUMNS, "definition"]


def enriched_clicks(records: DataFrame, users: DataFrame, codes: DataFrame) -> DataFrame:
    """Decoded clicks with the user's name and city and the status definition (stream-static joins).

    One row per click: ``CLICK_COLUMNS`` plus ``definition``.  The status
    codes are broadcast after a size check; the user snapshot is joined as
    the planner chooses.
    """
    c = plan.clicks(records)
    u = users.select("user_id", "username", "city")
    d = bounded_broadcast(codes.select(F.col("code").alias("_code"), "definition"), plan.CODE_BROADCAST_ROWS)
    with_users = c.join(u, F.col("userid") == F.col("user_id"), "left")
    with_codes = with_users.join(d, F.col("status") == F.col("_code"), "left")
    return with_codes.select(*ENRICHED_COLUMNS)


def split_enriched(enriched: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clicks, clicks with user name and city, and clicks with code definitions, from enriched rows."""
    c = enriched.select("partition", "offset", "event_ts", "userid", "ip", "request", "status", "bytes")
    uc = enriched.select(*plan.CLICK_COLUMNS)
    cc = enriched.select("partition", "offset", "event_ts", F.col("status").alias("code"), "definition")
    return c, uc, cc


def tables_from_enriched(enriched: DataFrame, watermark: str | None = None) -> dict[str, DataFrame]:
    """Changes of the seven windowed click tables over a stream of enriched clicks."""
    c, uc, cc = split_enriched(enriched)
    return {
        "events_per_min": plan.events_per_min(c, watermark),
        "pages_per_min": plan.pages_per_min(c, watermark),
        "user_sessions": session_changes(uc, watermark=watermark),
        "error_alerts": plan.error_alerts(c, watermark=watermark),
        "errors_per_min": plan.errors_per_min(c, watermark),
        "code_counts": plan.code_counts(cc, watermark),
        "user_ip_activity": plan.user_ip_activity(uc, watermark),
    }


# Columns that identify a row of each windowed table: its group keys and window start (session end for sessions).
TABLE_KEYS = {
    "events_per_min": ["userid", "event_ts"],
    "pages_per_min": ["userid", "event_ts"],
    "user_sessions": SESSION_KEYS,
    "error_alerts": ["status", "event_ts"],
    "errors_per_min": ["status", "event_ts"],
    "code_counts": ["code", "definition", "event_ts"],
    "user_ip_activity": ["username", "ip", "city", "event_ts"],
}


def _outputs(name: str) -> Outputs:
    """The table as it is, but for sessions that are gone."""
    return {name: present if name == "user_sessions" else lambda rows: rows}


def clickstream_tables(
    spark: SparkSession,
    clickstream_path: str,
    users: DataFrame,
    codes: DataFrame,
    work_dir: str,
    tables: bool = True,
    export: bool = True,
    max_files_per_trigger: int | None = None,
    watermark: str | None = None,
    compact_every: int = 10,
) -> dict[str, str]:
    """Maintain the seven windowed tables from the click topic files, and export their updates.

    ``users`` and ``codes`` are current snapshots (see ``plans.clicks``).
    Raw records are decoded and enriched once by an append query into
    ``enriched`` (typed columns, exactly-once file sink); every table and
    export query then streams those rows, so the JSON is parsed and the
    lookups joined once, not once per query.
    With ``tables`` each table is a query with its own checkpoint that
    writes only the windows a micro-batch changed (update mode) and folds
    them into the table every ``compact_every`` batches.  With ``export``
    every update is written as time-stamped JSON documents, with ``tables``
    by the same query, so that no window is counted twice; a session that
    is gone, because a late click lengthened it or joined it to another,
    is exported with NULL events.  A ``watermark`` bounds the state.
    Returns table and export paths.
    """
    paths: dict[str, str] = {}
    schema = spark.read.parquet(clickstream_path).schema

    # Stage 1: every raw record is decoded and enriched once, into an exactly-once append table.
    enriched_path = f"{work_dir}/enriched"
    raw = parquet_stream(spark, clickstream_path, schema, max_files_per_trigger)
    run_append(enriched_clicks(raw, users, codes), enriched_path, f"{work_dir}/checkpoint-enriched")
    paths["enriched"] = enriched_path
    enriched_schema = spark.read.parquet(enriched_path).schema

    # Stage 2: the queries of the tables read the typed, enriched rows as a stream.
    def source() -> DataFrame:
        return parquet_stream(spark, enriched_path, enriched_schema, max_files_per_trigger)

    # All queries start together and run side by side; each keeps its own checkpoint.
    running: list[StreamingQuery] = []
    for name, table in tables_from_enriched(source(), watermark).items() if tables or export else ():
        folder = f"{work_dir}/{name}"
        if tables:
            documents = document_writer(f"{work_dir}/export", name) if export else None
            running.append(start_changelog_tables(table, folder, TABLE_KEYS[name], _outputs(name), compact_every, export=documents))
        else:
            running.append(start_export(table, f"{work_dir}/export", f"{folder}/checkpoint-export", name))
        if export:
            paths[f"export/{name}"] = f"{work_dir}/export/table={name}"
    for query in running:
        query.awaitTermination()
    if tables:
        for name, keys in TABLE_KEYS.items():
            paths.update(finish_changelog_tables(spark, f"{work_dir}/{name}", keys, _outputs(name)))
    return paths


def topic_pipeline(
    spark: SparkSession,
    clickstream_path: str,
    user_updates_path: str,
    status_codes_path: str,
    work_dir: str,
    tables: bool = True,
    export: bool = True,
    watermark: str | None = None,
    compact_every: int = 10,
) -> dict[str, str]:
    """All three topics as streams: user and status-code snapshots, then the seven click tables.

    The two changelog topics are kept as current-snapshot tables (each a
    checkpointed stream); the click stream is enriched against the newest
    snapshots and maintains and/or exports the windowed tables.
    """
    user_stream = parquet_stream(spark, user_updates_path)
    code_stream = parquet_stream(spark, status_codes_path)
    users_q = start_snapshot(user_stream, ["user_id"], ["offset"], plan.USER_VALUES, f"{work_dir}/web_users", "web_users")
    codes_q = start_snapshot(code_stream, ["code"], ["offset"], plan.CODE_VALUES, f"{work_dir}/status_codes", "status_codes")
    users_q.awaitTermination()
    codes_q.awaitTermination()
    users = spark.read.parquet(finish_snapshot(spark, ["user_id"], plan.USER_VALUES, f"{work_dir}/web_users", "web_users"))
    codes = spark.read.parquet(finish_snapshot(spark, ["code"], plan.CODE_VALUES, f"{work_dir}/status_codes", "status_codes"))
    return clickstream_tables(
        spark, clickstream_path, users, codes, f"{work_dir}/clicks", tables=tables, export=export,
        watermark=watermark, compact_every=compact_every,
    )
