"""Erasing deleted users from stored tables."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from staylens.jobs.erasure import store_and_erase
from staylens.plans.clicks import decode_clicks
from staylens.sources.tables import read_table
from tests.conftest import rows_of


def test_no_stored_file_holds_a_deleted_user(spark, scratch):
    # Made up: user 1 is deleted and has a day of clicks alone, user 2 came back after a deletion, user 3 never left.
    clicks = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (None, 2), (3, 3)], "userid long, day int")
    updates = spark.createDataFrame([(1, "a", 1, 0), (1, None, 3, 1), (2, None, 1, 2), (2, "b", 1, 3), (3, "c", 1, 4)], "user_id long, username string, day int, offset long")
    at = F.expr("timestamp(date_add('2026-03-01', day - 1))")
    blank = {c: F.lit(None).cast("string") for c in ("registered_at", "first_name", "last_name", "city", "level")}
    clicks, updates = clicks.select("userid", at.alias("rowtime")), updates.withColumns(blank).withColumn("rowtime", at).drop("day")
    report = store_and_erase(clicks, updates, f"{scratch}/stored")
    assert rows_of(report.selectExpr("table_name", "day(day)", "kept", "erased").collect()) == rows_of(
        [("clicks", 1, 0, 1), ("clicks", 2, 2, 1), ("clicks", 3, 1, 0), ("user_updates", 1, 3, 1), ("user_updates", 3, 1, 0)]
    )
    files = glob.glob(f"{scratch}/stored/clicks/**/*.parquet", recursive=True) + glob.glob(f"{scratch}/stored/kept_clicks/*.parquet")
    assert rows_of(spark.read.parquet(*files).select("userid").distinct().collect()) == [(2,), (3,), (None,)]
    # Only days with rows to erase were written anew.
    assert rows_of(spark.read.parquet(f"{scratch}/stored/kept_clicks").selectExpr("day(day)").distinct().collect()) == [(2,)]
    again = store_and_erase(spark.read.parquet(f"{scratch}/stored/clicks").drop("day"), spark.read.parquet(f"{scratch}/stored/user_updates").drop("day"), f"{scratch}/again")
    assert again.agg(F.sum("erased")).first()[0] == 0


def test_stored_days_hold_what_the_report_says(spark, sf001, scratch):
    clicks, updates = decode_clicks(read_table(spark, sf001, "clickstream")), read_table(spark, sf001, "user_updates")
    report = store_and_erase(clicks.where("userid % 2 = 0 or day(rowtime) > 4"), updates, f"{scratch}/stored")
    stored = spark.read.parquet(f"{scratch}/stored/clicks").groupBy("day").count()
    assert rows_of(stored.collect()) == rows_of(report.where("table_name = 'clicks' and kept > 0").select("day", "kept").collect())
