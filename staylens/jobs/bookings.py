"""Booking record jobs: masking, typed dates, contract checks, stay classes, enriched feed, stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.records import to_topic_records
from staylens.plans import bookings as plan
from staylens.sources.files import save_table
from staylens.sources.tables import read_table, table_path
from staylens.streaming.bookings import booking_stream as run_booking_stream
from staylens.workspace import run_dir


def booking_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings with the booking time masked."""
    return plan.mask_booking_time(read_table(spark, data_dir, "bookings"))


def booking_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking date and time strings as typed values."""
    return plan.typed_dates(read_table(spark, data_dir, "bookings"))


def stay_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay length class of every booking."""
    return plan.stay_categories(read_table(spark, data_dir, "bookings"))


def booking_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check bookings against the record contract; write clean and quarantine tables.

    The checked rows are written once; the clean table (valid rows, booking
    columns) and the quarantine table (invalid rows with reasons) are cut
    from that file, and the result is read back from the two tables.
    """
    work = run_dir(spark, "booking_conform")
    checked_path = f"{work}/checked"
    plan.conform(read_table(spark, data_dir, "bookings")).write.parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    clean = save_table(checked.where("valid").select(*plan.BOOKING_COLUMNS), "bookings_clean", f"{work}/bookings_clean")
    quarantine = save_table(checked.where(~F.col("valid")), "bookings_quarantine", f"{work}/bookings_quarantine")
    return clean.select("id", F.lit(True).alias("valid"), F.array().cast("array<string>").alias("reasons")).unionByName(
        quarantine.select("id", "valid", "reasons")
    )


def enriched_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched booking feed; also published as JSON records keyed by booking id."""
    enriched = plan.enrich(read_table(spark, data_dir, "bookings"))
    to_topic_records(enriched, ["id"]).write.parquet(f"{run_dir(spark, 'enriched_bookings')}/published")
    return enriched


def booking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the booking stream (twice: a resume finds nothing new) and return the running counts."""
    work = run_dir(spark, "booking_stream")
    path = table_path(data_dir, "bookings")
    run_booking_stream(spark, path, work)
    tables = run_booking_stream(spark, path, work)
    return spark.read.parquet(tables["category_counts"])


def booking_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per broken contract rule."""
    return plan.quarantine_summary(read_table(spark, data_dir, "bookings"))
