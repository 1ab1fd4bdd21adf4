"""Booking stream: mask, classify, publish keyed JSON records, keep running counts per stay class."""

from __future__ import annotations

from pyspark.sql import SparkSession

from staylens.operators.records import to_topic_records
from staylens.plans import bookings as plan
from staylens.streaming.sinks import finish_changelog_tables, start_changelog_tables
from staylens.streaming.sources import parquet_stream


def booking_stream(
    spark: SparkSession, bookings_path: str, work_dir: str, max_files_per_trigger: int | None = None
) -> dict[str, str]:
    """Run the booking feed until the available files are processed.

    Two queries share the source, each with its own checkpoint:

    * publish: masked and classified records as (key, value) JSON, key
      ``{"id": ...}``, appended with the exactly-once file sink;
    * counts: per (stay category, hotel) record counts as streaming state;
      micro-batches write the changed counts, which are folded per key and
      rolled up into ``category_counts``.

    Returns the paths of ``published`` and ``category_counts``.  A second
    call with the same ``work_dir`` resumes where the first stopped.
    """
    def source():
        return parquet_stream(spark, bookings_path, plan.BOOKING_SCHEMA, max_files_per_trigger)

    # Both queries run side by side, each with its own checkpoint.
    publish = (
        to_topic_records(plan.enrich(source()), ["id"])
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{work_dir}/checkpoint/published")
        .trigger(availableNow=True)
        .start(f"{work_dir}/published")
    )
    keys = ["stay_category", "hotel_id"]
    outputs = {"category_counts": plan.roll_up_category_counts}
    state = plan.category_hotel_counts(plan.enrich(source()))
    counts = start_changelog_tables(state, f"{work_dir}/counts", keys, outputs)
    publish.awaitTermination()
    counts.awaitTermination()
    return {"published": f"{work_dir}/published", **finish_changelog_tables(spark, f"{work_dir}/counts", keys, outputs)}
