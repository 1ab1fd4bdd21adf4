"""Erasure of what is stored about deleted users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.changelog import all_null, latest_by_key
from staylens.plans.clicks import CURRENT_USERS_SQL, DECODED_CLICKS_SQL, USER_VALUES, decode_clicks
from staylens.sources.tables import read_table
from staylens.workspace import materialize, run_dir


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store decoded clicks and user changes, erase deleted users from both, and report what each day lost."""
    clicks, updates = decode_clicks(read_table(spark, data_dir, "clickstream")), read_table(spark, data_dir, "user_updates")
    return store_and_erase(clicks, updates, run_dir(spark, "erase_deleted_users"))


def store_and_erase(clicks: DataFrame, user_updates: DataFrame, folder: str) -> DataFrame:
    """Store both tables by day as ``folder``/clicks and ``folder``/user_updates, without rows of deleted users.

    A user is deleted when the newest record has no values. All the user's
    clicks go, and all records but the deletions themselves, so that a copy
    that arrives later is recognised too. Returns kept and erased rows per
    table and day. ``folder`` must not hold these tables yet.
    """
    stored_clicks, stored_updates = _store_days(clicks, f"{folder}/clicks"), _store_days(user_updates, f"{folder}/user_updates")

    newest = latest_by_key(stored_updates, ["user_id"], ["offset"], USER_VALUES, drop_deleted=False)
    deleted = materialize(newest.where(all_null(USER_VALUES)).select(F.col("user_id").alias("deleted")))
    of_deleted = F.col("deleted").isNotNull()
    marked = {
        "clicks": stored_clicks.join(deleted, F.col("userid") == F.col("deleted"), "left").withColumn("erase", of_deleted),
        "user_updates": stored_updates.join(deleted, F.col("user_id") == F.col("deleted"), "left").withColumn("erase", of_deleted & ~all_null(USER_VALUES)),
    }
    reports = [
        rows.groupBy(F.lit(name).alias("table_name"), "day").agg(F.count_if(~F.col("erase")).alias("kept"), F.count_if("erase").alias("erased"))
        for name, rows in marked.items()
    ]
    report = materialize(reports[0].union(reports[1]))
    for name, rows in marked.items():
        _replace_days(rows, report.where((F.col("table_name") == name) & (F.col("erased") > 0)), f"{folder}/{name}", f"{folder}/kept_{name}")
    return report


def _store_days(table: DataFrame, path: str) -> DataFrame:
    """``table`` as read back from ``path``, where it is stored in one folder per UTC day."""
    dated = table.withColumn("day", F.to_date("rowtime"))
    dated.write.partitionBy("day").parquet(path)
    return table.sparkSession.read.schema(dated.schema).parquet(path)


def _replace_days(marked: DataFrame, days: DataFrame, table: str, kept: str) -> None:
    """Write the days of ``table`` that hold rows to erase anew, from a copy of their other rows in ``kept``; other days stay untouched."""
    spark = marked.sparkSession
    # One value per stored day: it lets the scan skip the days that lose nothing.
    found = days.select("day", "kept").collect()
    columns = [c for c in marked.columns if c not in ("deleted", "erase")]
    rows = marked.where(F.col("day").isin([row.day for row in found]) & ~F.col("erase")).select(*columns)
    rows.write.parquet(kept)
    stored = spark.read.parquet(kept)
    stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table)
    # Spark replaces only days that it gets rows for; a day that lost all of them gets an empty file.
    for row in found:
        if not row.kept:
            stored.drop("day").limit(0).write.mode("overwrite").parquet(f"{table}/day={row.day}")


ERASED_ROWS_SQL = f"""
WITH deleted AS (SELECT DISTINCT user_id FROM user_updates WHERE user_id NOT IN (SELECT user_id FROM ({CURRENT_USERS_SQL}))),
rows AS (SELECT 'clicks' AS table_name, rowtime::DATE AS day, coalesce(userid IN (FROM deleted), false) AS erase FROM ({DECODED_CLICKS_SQL})
         UNION ALL
         SELECT 'user_updates', (rowtime AT TIME ZONE 'UTC')::DATE, user_id IN (FROM deleted) AND coalesce({', '.join(f'{v}::TEXT' for v in USER_VALUES)}) IS NOT NULL
         FROM user_updates)
SELECT table_name, day, count(*) FILTER (NOT erase) AS kept, count(*) FILTER (erase) AS erased FROM rows GROUP BY 1, 2
"""
