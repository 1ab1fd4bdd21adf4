"""City weather statistics, from the hotel weather file stream and in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans import summaries
from staylens.plans import weather as plan
from staylens.sources.tables import read_table, table_path
from staylens.streaming.weather import city_weather_stream as run_city_weather_stream
from staylens.workspace import run_dir


def _stream_tables(spark: SparkSession, data_dir: str, job: str) -> dict[str, str]:
    work = run_dir(spark, job)
    path = table_path(data_dir, "hotel_weather")
    only = None if job == "city_weather_stream" else job
    run_city_weather_stream(spark, path, work, only=only)
    # Restart from the checkpoint: nothing new arrives, the tables stay as they are.
    return run_city_weather_stream(spark, path, work, only=only)


def city_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day statistics, kept by the file stream."""
    return spark.read.parquet(_stream_tables(spark, data_dir, "city_daily_stats")["city_daily_stats"])


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten cities with most distinct hotel names, kept by the file stream."""
    return spark.read.parquet(_stream_tables(spark, data_dir, "top_cities")["top_cities"])


def city_weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole city weather stream; return the daily series of the top cities."""
    return spark.read.parquet(_stream_tables(spark, data_dir, "city_weather_stream")["top_city_series"])


def top_city_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics of the ten top cities (batch)."""
    return plan.top_city_series(read_table(spark, data_dir, "hotel_weather"))


def city_hotel_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct hotel names per city and day."""
    return plan.city_hotel_count_approx(read_table(spark, data_dir, "hotel_weather"))


def country_month_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct hotel names per country and month, from stored daily sketches; the newest day is added to the others."""
    store, weather = f"{run_dir(spark, 'country_month_hotels')}/days", read_table(spark, data_dir, "hotel_weather")
    newest = weather.agg(F.max("wthr_date")).first()[0]
    summaries.add_days(weather.where(~F.col("wthr_date").eqNullSafe(newest)), store)
    summaries.add_days(weather.where(F.col("wthr_date").eqNullSafe(newest)), store)
    return summaries.country_months(spark.read.schema("country string, names binary, day date").parquet(store))
