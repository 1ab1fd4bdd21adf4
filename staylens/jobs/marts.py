"""Monthly hotel marts, persisted as named tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans import marts, occupancy
from staylens.sources.files import save_table
from staylens.sources.tables import read_table
from staylens.workspace import run_dir


def _persist(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return save_table(df, name, path=f"{run_dir(spark, name)}/{name}")


def hottest_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten hotels per month by highest daily mean temperature, saved as table ``hottest_hotels``."""
    return _persist(spark, marts.hottest_hotels(read_table(spark, data_dir, "hotel_weather")), "hottest_hotels")


def temperature_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten hotels per month by temperature range, saved as table ``temperature_swing``."""
    return _persist(spark, marts.temperature_swing(read_table(spark, data_dir, "hotel_weather")), "temperature_swing")


def busiest_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten hotels per month by stays, saved as table ``busiest_hotels``."""
    return _persist(spark, marts.busiest_hotels(read_table(spark, data_dir, "bookings")), "busiest_hotels")


def long_stay_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather summary of every long stay, saved as table ``long_stay_weather``."""
    plan = marts.long_stay_weather(read_table(spark, data_dir, "bookings"), read_table(spark, data_dir, "hotel_weather"))
    return _persist(spark, plan, "long_stay_weather")


def hotel_marts(spark: SparkSession, data_dir: str, schema: str = "datalake") -> DataFrame:
    """Land both inputs in ``schema``, build the four marts from the landed tables, save them there too, and count every table's rows.

    A later run replaces these six tables and no others.
    """
    work = run_dir(spark, "hotel_marts")
    saved = lambda name, df: save_table(df, name, f"{work}/{name}", schema=schema)
    weather, bookings = (saved(name, read_table(spark, data_dir, name)) for name in ("hotel_weather", "bookings"))
    tables = {
        "hotel_weather": weather,
        "bookings": bookings,
        "hottest_hotels": saved("hottest_hotels", marts.hottest_hotels(weather)),
        "temperature_swing": saved("temperature_swing", marts.temperature_swing(weather)),
        "busiest_hotels": saved("busiest_hotels", marts.busiest_hotels(bookings)),
        "long_stay_weather": saved("long_stay_weather", marts.long_stay_weather(bookings, weather)),
    }
    counts = [table.select(F.lit(name).alias("table_name"), F.count("*").alias("rows")) for name, table in tables.items()]
    return reduce(DataFrame.union, counts)


def booking_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest check-in and latest check-out over all bookings."""
    return marts.booking_date_bounds(read_table(spark, data_dir, "bookings"))


def booking_month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month between the booking date bounds."""
    return marts.booking_month_spine(read_table(spark, data_dir, "bookings"))


def stay_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (stay, month touched) pair."""
    return marts.stay_months(read_table(spark, data_dir, "bookings"))


def hotel_month_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays per hotel and month."""
    return marts.hotel_month_visits(read_table(spark, data_dir, "bookings"))


def long_stay_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hotel temperatures for every long stay."""
    plan = marts.long_stay_readings(read_table(spark, data_dir, "bookings"), read_table(spark, data_dir, "hotel_weather"))
    return plan.select("id", "hotel_id", "wthr_date", "avg_tmpr_c")


def hotel_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without a reading per hotel and month."""
    return marts.hotel_reading_gaps(read_table(spark, data_dir, "hotel_weather"))


def hotel_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied rooms and guests per hotel and night, to plan staff and prices."""
    return occupancy.hotel_occupancy(read_table(spark, data_dir, "bookings"))


def occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected rooms per hotel for the three months after the cut-off, from the bookings made before it."""
    return occupancy.occupancy_forecast(read_table(spark, data_dir, "bookings"))
