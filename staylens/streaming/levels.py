"""Clicks joined with their user as of the click, where clicks and user changes may both arrive late.

A late user change alters clicks that were joined long ago. So everything is
stored as it arrives, and a micro-batch joins whole hours anew: the hours of
its own clicks, and those of stored clicks that one of its changes may apply
to. Results are kept per hour, and the newest version of an hour counts.
Work follows the hours touched, not the length of the history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.operators.changelog import asof_values
from staylens.plans import clicks as plan
from staylens.streaming.sinks import finished_batches


def keep_asof_hours(
    records: DataFrame, user_updates: DataFrame, values: list[str], work_dir: str, per_hour: Callable[[DataFrame], DataFrame]
) -> None:
    """Process all that is new in two streams, the click topic and the user changelog.

    ``per_hour`` gets whole hours of clicks with the user's ``values`` as of
    each click and ``hour``, the start of its hour in UTC, and returns the
    rows to keep, ``hour`` among them. Calling again with the same
    ``work_dir`` resumes; a micro-batch that was cut off is repeated and
    overwrites only what it wrote itself.
    """
    spark, arrived, tables = records.sparkSession, f"{work_dir}/arrived", f"{work_dir}/hours"
    clicks, changes = plan.clicks(records), user_updates.select("user_id", "rowtime", "offset", *values)
    either = clicks.select(F.lit("click").alias("kind"), F.to_date("event_ts").alias("day"), F.struct("*").alias("click")).unionByName(
        changes.select(F.lit("change").alias("kind"), F.to_date("rowtime").alias("day"), F.struct("*").alias("change")), allowMissingColumns=True
    )
    schema = StructType([*either.schema.fields]).add("batch_id", "integer")

    def join_again(batch: DataFrame, batch_id: int) -> None:
        batch.write.partitionBy("kind", "day").mode("overwrite").parquet(f"{arrived}/batch_id={batch_id}")
        stored = batch.sparkSession.read.schema(schema).parquet(arrived)
        all_clicks = stored.where("kind = 'click'").select("click.*", "day", "batch_id", F.date_trunc("hour", "click.event_ts").alias("hour"))
        all_changes = stored.where("kind = 'change'").select("change.*", "day", "batch_id")

        new = F.col("batch_id") == batch_id
        changed = all_changes.where(new).groupBy("user_id").agg(F.min("rowtime").alias("since"))
        first_day = all_changes.where(new).agg(F.min("day")).first()[0]
        altered = all_clicks.where(F.col("day") >= F.lit(first_day)).join(changed, F.expr("userid = user_id and event_ts >= since"), "left_semi")
        touched = f"{work_dir}/touched/batch_id={batch_id}"
        all_clicks.where(new).select("day", "hour").union(altered.select("day", "hour")).distinct().write.mode("overwrite").parquet(touched)
        hours = batch.sparkSession.read.parquet(touched)

        # One value per day of history: it lets the scan skip all other days.
        days = [row.day for row in hours.select("day").distinct().collect()]
        again = all_clicks.where(F.col("day").isin(days)).join(hours.select("hour"), "hour", "left_semi").select(*clicks.columns, "hour")
        joined = asof_values(again, "userid", "event_ts", all_changes, "user_id", "rowtime", "offset", values)
        per_hour(joined).write.mode("overwrite").parquet(f"{tables}/batch_id={batch_id}")

    writer = either.writeStream.foreachBatch(join_again).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def newest_hours(spark: SparkSession, work_dir: str) -> DataFrame:
    """The rows kept by ``keep_asof_hours``, every hour in its newest complete version."""
    folder = f"{work_dir}/hours"
    versions = [f"{folder}/batch_id={b}" for b in finished_batches(spark, folder)]
    rows = spark.read.option("basePath", folder).parquet(*versions)
    newest = rows.groupBy("hour").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["hour", "batch_id"], "left_semi").drop("batch_id")


def level_traffic(records: DataFrame, user_updates: DataFrame, work_dir: str) -> DataFrame:
    """Traffic per hour and membership level at the time of the click, over all that has arrived in both streams."""
    keep_asof_hours(records, user_updates, ["level"], work_dir, plan.traffic_per_level)
    return newest_hours(records.sparkSession, work_dir).select("level", F.col("hour").alias("event_ts"), "clicks", "users", "errors", "bytes")
