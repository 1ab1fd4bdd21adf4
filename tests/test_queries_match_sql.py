"""Every plan with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from staylens.jobs import weather as weather_jobs
from staylens.plans.summaries import add_days, country_months


def test_approximate_hotel_counts_stay_within_bound(spark, data_root):
    from staylens.plans.weather import city_daily_stats

    data = f"{data_root}/sf0.1"
    approx = weather_jobs.city_hotel_count_approx(spark, data)
    exact = city_daily_stats(spark.read.parquet(f"{data}/hotel_weather.parquet")).select("city", "day", "hotel_count")
    joined = approx.join(exact, [approx.city.eqNullSafe(exact.city), approx.day == exact.day], "full")
    assert joined.count() == exact.count() == approx.count()
    bad = joined.where(
        (F.abs(F.col("hotel_count_approx") - F.col("hotel_count")) > F.greatest(F.lit(1.0), 0.1 * F.col("hotel_count")))
        | ((F.col("hotel_count") > 0) & (F.col("hotel_count_approx") < 1))
    )
    assert bad.count() == 0


def test_country_months_come_from_stored_days(spark, data_root, scratch):
    weather = spark.read.parquet(f"{data_root}/sf0.1/hotel_weather.parquet")
    month = F.trunc(F.to_date("wthr_date"), "month").alias("month")
    exact = {tuple(row)[:2]: row["names"] for row in weather.groupBy("country", month).agg(F.count_distinct("name").alias("names")).collect()}
    found = {tuple(row)[:2]: row["hotels_approx"] for row in weather_jobs.country_month_hotels(spark, f"{data_root}/sf0.1").collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - names) <= max(1, 0.1 * names) for key, names in exact.items())
    # Made up: days that come one after another, the second of them twice, and a country without names.
    rows = [("A", "x", "2025-06-01"), ("A", "y", "2025-06-02"), ("A", "x", "2025-06-02"), ("A", "x", "2025-07-01"), ("B", None, "2025-06-02")]
    days = spark.createDataFrame(rows, "country string, name string, wthr_date string")
    for day in ("2025-06-01", "2025-06-02", "2025-06-02", "2025-07-01"):
        add_days(days.where(F.col("wthr_date") == day), f"{scratch}/days")
    stored = country_months(spark.read.parquet(f"{scratch}/days")).selectExpr("country", "month(month)", "hotels_approx")
    assert sorted(tuple(row) for row in stored.collect()) == [("A", 6, 2), ("A", 7, 1), ("B", 6, 0)]
