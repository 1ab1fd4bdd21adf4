"""Clickstream jobs over the click, status-code and user topic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.rollups import reaching
from staylens.plans import clicks as plan
from staylens.sources.tables import read_table, table_path
from staylens.streaming.changelog import snapshot_table
from staylens.streaming.clicks import TABLE_KEYS, topic_pipeline
from staylens.streaming.levels import level_traffic as keep_level_traffic
from staylens.streaming.sinks import run_changelog_tables
from staylens.streaming.sources import parquet_stream
from staylens.workspace import run_dir


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clickstream")


def _windowed(spark: SparkSession, data_dir: str, length_s: int) -> DataFrame:
    """Records that the dashboards' windows of ``length_s`` seconds can hold."""
    return reaching(_records(spark, data_dir), "rowtime", length_s)


def _session_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks with user names of all sessions that end in the dashboards' range, and up to the gap after it, which shows where the last ones end."""
    records, users = _records(spark, data_dir), _users(spark, data_dir)
    return plan.user_clickstream(reaching(records, "rowtime", 30, start=plan.open_sessions_since(records, users)), users)


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_updates")


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_codes")


def click_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed click rows from the raw click topic."""
    return plan.decode_clicks(_records(spark, data_dir))


def latest_web_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row of every web user, kept by reading the changelog as a stream into a checkpointed table."""
    updates = parquet_stream(spark, table_path(data_dir, "user_updates"))
    return spark.read.parquet(snapshot_table(updates, ["user_id"], ["offset"], plan.USER_VALUES, run_dir(spark, "latest_web_users"), "web_users"))


def latest_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current definition of every status code."""
    return plan.current_codes(_codes(spark, data_dir))


def user_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks with the current user's name and city."""
    return plan.user_clickstream(_records(spark, data_dir), _users(spark, data_dir))


def enriched_error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks with the current definition of their status code."""
    return plan.enriched_error_codes(_records(spark, data_dir), _codes(spark, data_dir))


def asof_user_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks with the user's name and city as of the click's time."""
    return plan.asof_user_clickstream(_records(spark, data_dir), _users(spark, data_dir))


def asof_error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks with the status definition as of the click's time."""
    return plan.asof_error_codes(_records(spark, data_dir), _codes(spark, data_dir))


def events_per_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user per minute, kept by reading the topic as a stream into a checkpointed table."""
    windows = plan.events_per_min(plan.clicks(parquet_stream(spark, table_path(data_dir, "clickstream"))))
    return spark.read.parquet(run_changelog_tables(windows, run_dir(spark, "events_per_min"), TABLE_KEYS["events_per_min"], {"events": lambda rows: rows})["events"])


def pages_per_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page requests per user in hopping minute windows."""
    return plan.pages_per_min(plan.clicks(_records(spark, data_dir)))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per username session."""
    return plan.user_sessions(user_clickstream(spark, data_dir))


def error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error statuses above the alert threshold per hopping minute."""
    return plan.error_alerts(plan.clicks(_records(spark, data_dir)))


def errors_per_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error statuses per hopping minute."""
    return plan.errors_per_min(plan.clicks(_records(spark, data_dir)))


def code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (code, definition) pairs per 30 s window."""
    return plan.code_counts(enriched_error_codes(spark, data_dir))


def user_ip_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (username, ip, city) per minute."""
    return plan.user_ip_activity(user_clickstream(spark, data_dir))


def malicious_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy (username, ip) sessions."""
    return plan.malicious_user_sessions(user_clickstream(spark, data_dir))


def alert_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert dashboard series."""
    return plan.alert_series(plan.error_alerts(plan.clicks(_windowed(spark, data_dir, 60))))


def user_ip_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """User dashboard rollup."""
    return plan.user_ip_rollup(plan.user_ip_activity(plan.user_clickstream(_windowed(spark, data_dir, 60), _users(spark, data_dir))))


def session_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session dashboard series."""
    return plan.session_series(plan.user_sessions(_session_clicks(spark, data_dir)))


def page_view_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view dashboard series."""
    return plan.page_view_series(plan.pages_per_min(plan.clicks(_windowed(spark, data_dir, 60))))


def code_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status dashboard rollup."""
    return plan.code_rollup(plan.code_counts(plan.enriched_error_codes(_windowed(spark, data_dir, 30), _codes(spark, data_dir))))


def event_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events dashboard series."""
    return plan.event_series(plan.events_per_min(plan.clicks(_windowed(spark, data_dir, 60))))


def heavy_session_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraping-client dashboard series."""
    return plan.heavy_session_series(plan.malicious_user_sessions(_session_clicks(spark, data_dir)))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legend figures of the session dashboard series."""
    return plan.session_series_summary(session_series(spark, data_dir))


def level_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly traffic per membership level, kept by reading clicks and user changes as streams."""
    topics = [parquet_stream(spark, table_path(data_dir, name)) for name in ("clickstream", "user_updates")]
    return keep_level_traffic(*topics, run_dir(spark, "level_traffic"))


def clickstream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three topics as streams into seven windowed tables and export their updates; rows and documents per table."""
    work = run_dir(spark, "clickstream_tables")
    paths = topic_pipeline(
        spark, table_path(data_dir, "clickstream"), table_path(data_dir, "user_updates"), table_path(data_dir, "status_codes"),
        work, export=True,
    )
    counts = [spark.read.parquet(p).select(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows")) for name, p in paths.items() if f"export/{name}" in paths]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    documents = spark.read.text(f"{work}/clicks/export").groupBy("table").agg(F.count(F.lit(1)).alias("documents"))
    return out.join(documents, "table", "left").select("table", "rows", F.coalesce("documents", F.lit(0)).alias("documents"))


def window_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every update of the seven windowed click tables as JSON documents; return the documents."""
    work = run_dir(spark, "window_table_export")
    topic_pipeline(
        spark, table_path(data_dir, "clickstream"), table_path(data_dir, "user_updates"), table_path(data_dir, "status_codes"),
        work, tables=False, export=True,
    )
    docs = spark.read.text(f"{work}/clicks/export")
    return docs.select("table", "batch_id", F.col("value").alias("document"))


def click_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late records and largest delay per click topic partition."""
    return plan.click_lateness(_records(spark, data_dir))
