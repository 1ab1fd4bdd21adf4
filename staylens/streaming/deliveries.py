"""Bookings as they are delivered: one Avro file after another, in folders ``delivery=<number>``.

Deliveries arrive in ascending order. After a restart of the delivering
side, the end of a file may come again at the start of the next one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.functions.stays import CATEGORIES
from staylens.operators.records import to_topic_records
from staylens.plans import bookings as plan
from staylens.streaming.sinks import finish_changelog_tables, finished_batches, start_changelog_tables
from staylens.streaming.sources import avro_stream

TOPIC_PARTITIONS = 3
DELIVERED = StructType([*plan.BOOKING_SCHEMA.fields]).add("delivery", "long")


def ingest(spark: SparkSession, deliveries: str, work_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Publish all new deliveries to the topic ``work_dir/topic`` and account for them.

    The booking time is masked before anything is published. Equal keys
    share one of the topic's partitions. A second query keeps the first
    delivery of every booking id as state and writes, per micro-batch, how
    many ids each delivery brought first. Both resume from their checkpoints.
    """
    source = lambda: avro_stream(spark, deliveries, DELIVERED, max_files_per_trigger)
    records = to_topic_records(plan.mask_booking_time(source()), ["id"], plan.BOOKING_COLUMNS, ["delivery"])
    publish = (
        records.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(TOPIC_PARTITIONS)).cast("int"))
        .writeStream.format("parquet")
        .partitionBy("partition")
        .option("checkpointLocation", f"{work_dir}/checkpoint-topic")
        .trigger(availableNow=True)
        .start(f"{work_dir}/topic")
    )

    def account(batch: DataFrame, batch_id: int) -> None:
        # Bookings that came before this micro-batch keep a first delivery up to the last one of the batches before.
        before = [f"{work_dir}/accounts/batch_id={b}" for b in finished_batches(spark, f"{work_dir}/accounts") if b < batch_id]
        known = spark.read.parquet(*before).agg(F.max("last")).first()[0] if before else None
        new = F.col("first") > F.lit(known) if known is not None else F.lit(True)
        brought = batch.groupBy("first").agg(F.count("*").alias("ids"), F.max("last").alias("last"))
        brought.withColumn("new", new).write.mode("overwrite").parquet(f"{work_dir}/accounts/batch_id={batch_id}")

    seen = source().groupBy("id").agg(F.min("delivery").alias("first"), F.max("delivery").alias("last"))
    accounts = seen.writeStream.outputMode("update").foreachBatch(account).option("checkpointLocation", f"{work_dir}/checkpoint-accounts").trigger(availableNow=True).start()
    publish.awaitTermination()
    accounts.awaitTermination()


def delivery_report(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per delivery its published records, the booking ids that no earlier one held, and the other records."""
    records = spark.read.parquet(f"{work_dir}/topic").groupBy("delivery").agg(F.count("*").alias("records"))
    new = spark.read.parquet(f"{work_dir}/accounts").where("new").groupBy(F.col("first").alias("delivery")).agg(F.sum("ids").alias("new_bookings"))
    counts = records.join(new, "delivery", "left").withColumn("new_bookings", F.coalesce("new_bookings", F.lit(0)))
    return counts.withColumn("repeats", F.col("records") - F.col("new_bookings"))


# Tables behind the running counts, with their keys: the first delivery of every class and hotel, and each delivery's records.
COUNT_TABLES: Mapping[str, list[str]] = {"first_seen": ["stay_category", "hotel_id"], "delivered": ["delivery", "stay_category"]}


def category_running_counts(spark: SparkSession, deliveries: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running hotel counts per stay class after each delivery; resumes from its checkpoints.

    A hotel adds one to the distinct hotels of a class at the delivery that
    first names it, so running distinct counts become running sums, and the
    state is one row per class and hotel.
    """
    sources = {name: plan.delivered_classes(avro_stream(spark, deliveries, DELIVERED, max_files_per_trigger)) for name in COUNT_TABLES}
    tables = {
        "first_seen": sources["first_seen"].groupBy("stay_category", "hotel_id").agg(F.min("delivery").alias("delivery")),
        "delivered": sources["delivered"].groupBy("delivery", "stay_category").agg(F.count("*").alias("records"), F.count("hotel_id").alias("hotels")),
    }
    same = lambda table: table
    running = [start_changelog_tables(tables[name], f"{work_dir}/{name}", keys, {name: same}) for name, keys in COUNT_TABLES.items()]
    for query in running:
        query.awaitTermination()
    paths = [finish_changelog_tables(spark, f"{work_dir}/{name}", keys, {name: same})[name] for name, keys in COUNT_TABLES.items()]
    return running_counts(*map(spark.read.parquet, paths))


def running_counts(first_seen: DataFrame, delivered: DataFrame) -> DataFrame:
    """(delivery, stay_category, total_hotels, distinct_hotels) from the two tables of ``COUNT_TABLES``.

    A class has a row for every delivery from the first one that holds it.
    """
    new = first_seen.where("hotel_id is not null").groupBy("delivery", "stay_category").agg(F.count("*").alias("new"))
    every = delivered.select("delivery").distinct().withColumn("stay_category", F.explode(F.lit(CATEGORIES)))
    each = every.join(delivered, ["delivery", "stay_category"], "left").join(new, ["delivery", "stay_category"], "left")
    so_far = Window.partitionBy("stay_category").orderBy("delivery")
    total = lambda column: F.coalesce(F.sum(column).over(so_far), F.lit(0))
    summed = each.select("delivery", "stay_category", total("hotels").alias("total_hotels"), total("new").alias("distinct_hotels"), total("records").alias("records"))
    return summed.where("records > 0").drop("records")
