"""Streams equal their batch plans, also across a restart with new files arriving."""

from __future__ import annotations

import glob
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from staylens.jobs import clicks as click_jobs
from staylens.plans import bookings as booking_plan
from staylens.plans import clicks as click_plan
from staylens.plans import weather as weather_plan
from staylens.sources.tables import read_table
from staylens.streaming.bookings import booking_stream
from staylens.streaming.changelog import snapshot_table
from staylens.streaming.levels import keep_asof_hours, level_traffic, newest_hours
from staylens.streaming.sessions import SESSION_KEYS, present, session_changes
from staylens.streaming.sinks import (
    changed_rows, compact, document_writer, finish_changelog_tables, latest_version, run_changelog_tables, run_to_tables, start_changelog_tables,
)
from staylens.streaming.sources import parquet_stream
from staylens.streaming.weather import city_weather_stream
from tests.conftest import rows_of


def _drop_file(df, scratch: str, folder: str, name: str) -> None:
    """Write ``df`` as one Parquet file named ``name`` into ``folder`` (a new arrival for the stream)."""
    tmp = f"{scratch}/tmp-{name}"
    df.coalesce(1).write.parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    part = glob.glob(f"{tmp}/part-*.parquet")[0]
    shutil.copy(part, f"{folder}/{name}.parquet")


def test_events_per_min_stream_equals_batch_after_restart(spark, sf001, scratch):
    raw = read_table(spark, sf001, "clickstream")
    src = f"{scratch}/clicks"
    _drop_file(raw.where("partition = 0"), scratch, src, "a")
    _drop_file(raw.where("partition = 1"), scratch, src, "b")
    work = f"{scratch}/work"

    def run():
        stream = parquet_stream(spark, src, raw.schema, max_files_per_trigger=1)
        table = run_to_tables(click_plan.events_per_min(click_plan.clicks(stream)), work, {"t": lambda d: d})["t"]
        return rows_of(spark.read.parquet(table).collect())

    first = run()
    assert first == rows_of(click_plan.events_per_min(click_plan.clicks(raw.where("partition <= 1"))).collect())
    _drop_file(raw.where("partition > 1"), scratch, src, "c")
    assert run() == rows_of(click_plan.events_per_min(click_plan.clicks(raw)).collect())


def test_changed_windows_fold_into_the_batch_table_across_restarts(spark, sf001, scratch):
    raw = read_table(spark, sf001, "clickstream")
    src = f"{scratch}/clicks"
    # the late-arriving third file touches windows the first two already opened
    _drop_file(raw.where("partition = 0"), scratch, src, "a")
    _drop_file(raw.where("partition = 1"), scratch, src, "b")
    work = f"{scratch}/work"

    def run():
        stream = parquet_stream(spark, src, raw.schema, max_files_per_trigger=1)
        table = click_plan.events_per_min(click_plan.clicks(stream))
        path = run_changelog_tables(table, work, ["userid", "event_ts"], {"t": lambda d: d}, compact_every=2)["t"]
        return rows_of(spark.read.parquet(path).collect())

    assert run() == rows_of(click_plan.events_per_min(click_plan.clicks(raw.where("partition <= 1"))).collect())
    _drop_file(raw.where("partition > 1"), scratch, src, "c")
    assert run() == rows_of(click_plan.events_per_min(click_plan.clicks(raw)).collect())
    changed = spark.read.parquet(f"{work}/changes").where("batch_id = 2").count()
    assert 0 < changed < spark.read.parquet(f"{work}/changes").count()


def test_booking_stream_resumes_without_double_counting(spark, sf001, scratch):
    raw = read_table(spark, sf001, "bookings")
    src = f"{scratch}/bookings"
    _drop_file(raw.where("id % 2 = 0"), scratch, src, "a")
    work = f"{scratch}/work"
    booking_stream(spark, src, work)
    _drop_file(raw.where("id % 2 = 1"), scratch, src, "b")
    paths = booking_stream(spark, src, work)
    expected = booking_plan.category_counts(booking_plan.enrich(raw))
    assert rows_of(spark.read.parquet(paths["category_counts"]).collect()) == rows_of(expected.collect())
    published = spark.read.parquet(paths["published"])
    assert published.count() == raw.count()
    keys = published.select(F.get_json_object("key", "$.id").cast("bigint").alias("id"), F.get_json_object("value", "$.date_time").alias("dt"))
    assert keys.where(F.col("dt") != "0000-00-00 00:00:00").count() == 0
    assert keys.where(F.col("id").isNull()).count() == 0


@pytest.mark.parametrize("mode", ["complete", "update"])
def test_city_weather_stream_restart_reaches_batch_rows(spark, sf001, scratch, mode):
    raw = read_table(spark, sf001, "hotel_weather")
    src = f"{scratch}/hw"
    _drop_file(raw.where("month <= 7"), scratch, src, "a")
    work = f"{scratch}/work"
    city_weather_stream(spark, src, work, output_mode=mode)
    _drop_file(raw.where("month > 7"), scratch, src, "b")
    paths = city_weather_stream(spark, src, work, output_mode=mode)
    assert rows_of(spark.read.parquet(paths["city_daily_stats"]).collect()) == rows_of(weather_plan.city_daily_stats(raw).collect())
    assert rows_of(spark.read.parquet(paths["top_cities"]).collect()) == rows_of(weather_plan.top_cities(raw).collect())
    assert rows_of(spark.read.parquet(paths["top_city_series"]).collect()) == rows_of(weather_plan.top_city_series(raw).collect())


def test_user_snapshot_stream_equals_batch(spark, sf001, scratch):
    raw = read_table(spark, sf001, "user_updates")
    src = f"{scratch}/users"
    _drop_file(raw, scratch, src, "a")
    stream = parquet_stream(spark, src, raw.schema)
    path = snapshot_table(stream, ["user_id"], ["offset"], click_plan.USER_VALUES, f"{scratch}/work", "users")
    assert rows_of(spark.read.parquet(path).collect()) == rows_of(click_plan.current_users(raw).collect())


def test_seven_click_tables_stream_equals_batch(spark, sf001, scratch):
    from staylens.streaming.clicks import clickstream_tables

    records = read_table(spark, sf001, "clickstream")
    users = click_plan.current_users(read_table(spark, sf001, "user_updates"))
    codes = click_plan.current_codes(read_table(spark, sf001, "status_codes"))
    src = f"{scratch}/clicks"
    _drop_file(records.where("partition = 0"), scratch, src, "a")
    _drop_file(records.where("partition <> 0"), scratch, src, "b")
    paths = clickstream_tables(spark, src, users, codes, f"{scratch}/work", max_files_per_trigger=1)
    uc = click_plan.user_clickstream(records, read_table(spark, sf001, "user_updates"))
    c = click_plan.clicks(records)
    batch = {
        "events_per_min": click_plan.events_per_min(c),
        "pages_per_min": click_plan.pages_per_min(c),
        "user_sessions": click_plan.user_sessions(uc),
        "error_alerts": click_plan.error_alerts(c),
        "errors_per_min": click_plan.errors_per_min(c),
        "code_counts": click_plan.code_counts(click_plan.enriched_error_codes(records, read_table(spark, sf001, "status_codes"))),
        "user_ip_activity": click_plan.user_ip_activity(uc),
    }
    for name, expected in batch.items():
        assert rows_of(spark.read.parquet(paths[name]).collect()) == rows_of(expected.collect()), name
    exported = spark.read.text(f"{scratch}/work/export")
    assert exported.select("table").distinct().count() == 7


def test_changed_rows_take_newest_per_key_and_skip_an_unfinished_state(spark, scratch):
    work = f"{scratch}/tables"
    batches = {0: [("a", 1), ("b", 1)], 1: [("a", 2)], 2: [("c", 5), ("b", 3)]}
    for batch_id, rows in batches.items():
        spark.createDataFrame(rows, "k string, n int").write.parquet(f"{work}/changes/batch_id={batch_id}")
    # a compaction of batch 1 that stopped before it finished: wrong rows and no finished-write marker
    spark.createDataFrame([("a", 99)], "k string, n int").write.parquet(f"{work}/state/batch_id=1")
    os.remove(f"{work}/state/batch_id=1/_SUCCESS")
    got = sorted(tuple(r) for r in changed_rows(spark, work, ["k"]).collect())
    assert got == [("a", 2), ("b", 3), ("c", 5)]
    assert sorted(tuple(r) for r in changed_rows(spark, work, ["k"], upto=1).collect()) == [("a", 2), ("b", 1)]


def test_click_tables_with_a_watermark_keep_every_row(spark, sf001, scratch):
    from staylens.streaming.clicks import clickstream_tables

    records = read_table(spark, sf001, "clickstream")
    users = click_plan.current_users(read_table(spark, sf001, "user_updates"))
    codes = click_plan.current_codes(read_table(spark, sf001, "status_codes"))
    src = f"{scratch}/clicks"
    _drop_file(records.where("partition = 0"), scratch, src, "a")
    _drop_file(records.where("partition <> 0"), scratch, src, "b")
    paths = clickstream_tables(spark, src, users, codes, f"{scratch}/work", export=False, max_files_per_trigger=1, watermark="1 day")
    c = click_plan.clicks(records)
    # a day of allowed lateness drops no click, so the updated tables equal the batch tables
    assert rows_of(spark.read.parquet(paths["events_per_min"]).collect()) == rows_of(click_plan.events_per_min(c).collect())
    assert rows_of(spark.read.parquet(paths["error_alerts"]).collect()) == rows_of(click_plan.error_alerts(c).collect())
    sessions = click_plan.user_sessions(click_plan.user_clickstream(records, read_table(spark, sf001, "user_updates")))
    assert rows_of(spark.read.parquet(paths["user_sessions"]).collect()) == rows_of(sessions.collect())


def test_session_documents_replay_to_the_table(spark, sf001, scratch):
    from staylens.streaming.clicks import clickstream_tables

    records = read_table(spark, sf001, "clickstream")
    updates = read_table(spark, sf001, "user_updates")
    codes = click_plan.current_codes(read_table(spark, sf001, "status_codes"))
    src = f"{scratch}/clicks"
    for partition in range(3):
        _drop_file(records.where(F.col("partition") % 3 == partition), scratch, src, f"{partition}")
    paths = clickstream_tables(spark, src, click_plan.current_users(updates), codes, f"{scratch}/work", tables=False, max_files_per_trigger=1)
    replayed = {}
    for row in spark.read.text(paths["export/user_sessions"]).orderBy("batch_id").collect():
        document = json.loads(row["value"])
        replayed[document["username"], document["EVENT_TS"]] = document["events"]
    final = click_plan.user_sessions(click_plan.user_clickstream(records, updates)).collect()
    assert None in replayed.values()
    assert {key: events for key, events in replayed.items() if events is not None} == {(row["username"], int(row["event_ts"].timestamp() * 1000)): row["events"] for row in final}


def test_a_micro_batch_writes_only_the_sessions_of_its_users(spark, scratch):
    # Made up: (user, seconds) of clicks in three arrivals; the last one joins two sessions of one user.
    arrivals = [[("ann", 0), ("ann", 30), ("ann", 61), ("ann", 200), ("bob", 5)], [("bob", 36), ("bob", 400)], [("ann", 45), ("ann", 90)]]
    sessions = [{("ann", 30, 2), ("ann", 61, 1), ("ann", 200, 1), ("bob", 5, 1)}, {("bob", 36, 1), ("bob", 400, 1)}, {("ann", 30, None), ("ann", 61, None), ("ann", 90, 5)}]
    for batch_id, (clicks, expected) in enumerate(zip(arrivals, sessions, strict=True)):
        _drop_file(spark.createDataFrame(clicks, "username string, at long").selectExpr("username", "timestamp_seconds(at) AS event_ts"), scratch, f"{scratch}/in", f"{batch_id}")
        table = run_changelog_tables(session_changes(parquet_stream(spark, f"{scratch}/in")), f"{scratch}/work", SESSION_KEYS, {"t": present})["t"]
        written = spark.read.parquet(f"{scratch}/work/changes/batch_id={batch_id}").selectExpr("username", "unix_seconds(event_ts)", "events")
        assert {tuple(row) for row in written.collect()} == expected
    final = {tuple(row) for row in spark.read.parquet(table).selectExpr("username", "unix_seconds(event_ts)", "events").collect()}
    assert final == {("ann", 90, 5), ("ann", 200, 1), ("bob", 5, 1), ("bob", 36, 1), ("bob", 400, 1)}


def test_a_replayed_compaction_rewrites_its_state_from_the_older_one(spark, scratch):
    work = f"{scratch}/tables"
    batches = {0: [("a", 1), ("b", 1)], 1: [("a", 2)]}
    for batch_id, rows in batches.items():
        spark.createDataFrame(rows, "k string, n int").write.parquet(f"{work}/changes/batch_id={batch_id}")
    outputs = {"t": lambda d: d}
    compact(spark, work, ["k"], outputs, 0)
    compact(spark, work, ["k"], outputs, 1)
    compact(spark, work, ["k"], outputs, 1)  # the same batch again, as after a restart
    assert sorted(tuple(r) for r in spark.read.parquet(f"{work}/state/batch_id=1").collect()) == [("a", 2), ("b", 1)]


def test_latest_version_passes_over_an_unfinished_write(spark, scratch):
    folder = f"{scratch}/tables/t"
    spark.createDataFrame([("a", 1)], "k string, n int").write.parquet(f"{folder}/batch_id=3")
    spark.createDataFrame([("a", 2)], "k string, n int").write.parquet(f"{folder}/batch_id=4")
    os.remove(f"{folder}/batch_id=4/_SUCCESS")
    assert latest_version(spark, folder) == f"{folder}/batch_id=3"


def test_click_pipeline_keeps_tables_and_exports_their_updates(spark, data_root):
    rows = {row["table"]: row for row in click_jobs.clickstream_tables(spark, f"{data_root}/sf0.001").collect()}
    assert len(rows) == 7
    assert all(row["documents"] >= row["rows"] for row in rows.values())
    assert rows["events_per_min"]["rows"] == click_jobs.events_per_min(spark, f"{data_root}/sf0.001").count()


def test_one_query_keeps_a_table_and_exports_its_updates(spark, data_root, scratch):
    source = parquet_stream(spark, f"{data_root}/sf0.001/clickstream.parquet")
    counts = click_plan.events_per_min(click_plan.clicks(source))
    keys, outputs = ["userid", "event_ts"], {"events": lambda rows: rows}
    start_changelog_tables(counts, f"{scratch}/work", keys, outputs, export=document_writer(f"{scratch}/documents", "events")).awaitTermination()
    kept = spark.read.parquet(finish_changelog_tables(spark, f"{scratch}/work", keys, outputs)["events"])
    read = "from_json(value, 'userid long, events long, EVENT_TS long') as d"
    documents = spark.read.text(f"{scratch}/documents").selectExpr(read).selectExpr("d.userid", "d.events", "d.EVENT_TS")
    assert rows_of(documents.collect()) == rows_of(kept.selectExpr("userid", "events", "unix_millis(event_ts)").collect())


def test_late_clicks_and_late_user_changes_correct_reported_hours(spark, sf001, scratch):
    clicks, users = read_table(spark, sf001, "clickstream"), read_table(spark, sf001, "user_updates")
    # Later user changes come first, and clicks of all hours in both deliveries.
    parts = [(clicks.where("partition = 0"), users.where("offset % 2 = 1")), (clicks.where("partition > 0"), users.where("offset % 2 = 0"))]
    columns = [*click_plan.CLICK_COLUMNS]
    for number, (some_clicks, some_users) in enumerate(parts):
        _drop_file(some_clicks, scratch, f"{scratch}/clicks", f"c{number}")
        _drop_file(some_users, scratch, f"{scratch}/users", f"u{number}")
        streams = parquet_stream(spark, f"{scratch}/clicks", clicks.schema), parquet_stream(spark, f"{scratch}/users", users.schema)
        traffic = level_traffic(*streams, f"{scratch}/levels")
        keep_asof_hours(*streams, ["username", "city"], f"{scratch}/joined", lambda joined: joined)
    expected = click_plan.asof_user_clickstream(clicks, users)
    assert rows_of(newest_hours(spark, f"{scratch}/joined").select(*columns).collect()) == rows_of(expected.collect())
    at_once = click_jobs.level_traffic(spark, sf001)
    assert rows_of(traffic.collect()) == rows_of(at_once.collect())


def test_late_user_change_touches_only_hours_it_applies_to(spark, scratch):
    # Made up: two users click in two hours each; then one change arrives late.
    value = '{"userid": %d, "status": "200", "bytes": "7"}'
    rows = [("k", value % user, 0, 10 * user + hour, f"2026-03-02 0{hour}:30:00") for user in (1, 2) for hour in (1, 2)]
    clicks = spark.createDataFrame(rows, "key string, value string, partition int, offset long, t string").selectExpr("key", "value", "partition", "offset", "timestamp(t) as rowtime")
    users = spark.sql("select 1L as user_id, 'Gold' as level, timestamp'2026-03-02 02:00:00' as rowtime, 5L as offset")
    _drop_file(clicks, scratch, f"{scratch}/clicks", "a")
    _drop_file(users.limit(0), scratch, f"{scratch}/users", "none")
    for late in (False, True):
        if late:
            _drop_file(users, scratch, f"{scratch}/users", "late")
        streams = parquet_stream(spark, f"{scratch}/clicks", clicks.schema), parquet_stream(spark, f"{scratch}/users", users.schema)
        found = level_traffic(*streams, f"{scratch}/levels").selectExpr("level", "hour(event_ts)", "clicks", "users", "errors", "bytes")
        second = [("Gold", 2, 1, 1, 0, 7), (None, 2, 1, 1, 0, 7)] if late else [(None, 2, 2, 2, 0, 14)]
        assert rows_of(found.collect()) == rows_of([(None, 1, 2, 2, 0, 14), *second])
    assert {row[0].hour for row in spark.read.parquet(f"{scratch}/levels/hours/batch_id=1").select("hour").collect()} == {2}
