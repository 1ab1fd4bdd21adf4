"""Per-city daily hotel weather statistics and the top cities by hotel names.

The statistics are computed from a partial state keyed by (city, day,
hotel name): every exact figure (distinct names, mean, max, min) rolls up
from it, and it is what the file stream keeps between micro-batches, so a
city with very many hotels never becomes one large in-memory set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import parse_date

STATS_COLUMNS = ["city", "day", "hotel_count", "avg_tmpr", "max_tmpr", "min_tmpr"]


def name_day_state(hotel_weather: DataFrame) -> DataFrame:
    """Partial aggregates per (city, day, name): reading sum, count, max and min."""
    src = hotel_weather.select("city", parse_date("wthr_date").alias("day"), "name", "avg_tmpr_c")
    return src.groupBy("city", "day", "name").agg(
        F.sum("avg_tmpr_c").alias("t_sum"),
        F.count("avg_tmpr_c").alias("t_cnt"),
        F.max("avg_tmpr_c").alias("t_max"),
        F.min("avg_tmpr_c").alias("t_min"),
    )


def name_state(hotel_weather: DataFrame) -> DataFrame:
    """Readings per (city, hotel name): all that the ranking of cities needs."""
    return hotel_weather.groupBy("city", "name").agg(F.count(F.lit(1)).alias("readings"))


def daily_stats_from_state(state: DataFrame) -> DataFrame:
    """City and day statistics from the (city, day, name) state."""
    agg = state.groupBy("city", "day").agg(
        F.count("name").alias("hotel_count"),
        F.sum("t_sum").alias("_sum"),
        F.sum("t_cnt").alias("_cnt"),
        F.max("t_max").alias("max_tmpr"),
        F.min("t_min").alias("min_tmpr"),
    )
    avg = F.when(F.col("_cnt") > 0, F.col("_sum") / F.col("_cnt"))
    return agg.select("city", "day", "hotel_count", avg.alias("avg_tmpr"), "max_tmpr", "min_tmpr")


def top_cities_from_state(state: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` non-NULL cities with most distinct hotel names (ties by city)."""
    names = state.where(F.col("city").isNotNull() & F.col("name").isNotNull()).select("city", "name").distinct()
    counts = names.groupBy("city").agg(F.count(F.lit(1)).alias("distinct_hotel_count"))
    return counts.orderBy(F.col("distinct_hotel_count").desc(), F.col("city").asc()).limit(k)


def city_daily_stats(hotel_weather: DataFrame) -> DataFrame:
    """Per (city, day): distinct hotel names, mean, highest and lowest temperature."""
    return daily_stats_from_state(name_day_state(hotel_weather))


def top_cities(hotel_weather: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` cities by distinct hotel names."""
    return top_cities_from_state(name_day_state(hotel_weather), k)


def top_city_series_from_state(state: DataFrame, k: int = 10) -> DataFrame:
    """Daily statistics of the top ``k`` cities only; the (at most k) cities are broadcast."""
    top = F.broadcast(top_cities_from_state(state, k).select("city"))
    return daily_stats_from_state(state.join(top, "city", "left_semi"))


def top_city_series(hotel_weather: DataFrame, k: int = 10) -> DataFrame:
    """One daily statistics series per top city.

    The cities are ranked on their names alone; the second scan then keeps
    only the rows of at most ``k`` cities.
    """
    top = F.broadcast(top_cities_from_state(name_state(hotel_weather), k).select("city"))
    return city_daily_stats(hotel_weather.join(top, "city", "left_semi"))


def city_hotel_count_approx(hotel_weather: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct hotel names per (city, day) with a HyperLogLog++ sketch."""
    src = hotel_weather.select("city", parse_date("wthr_date").alias("day"), "name")
    return src.groupBy("city", "day").agg(F.approx_count_distinct("name", rsd).alias("hotel_count_approx"))


# Reference SQL (DuckDB).
CITY_DAILY_STATS_SQL = """
SELECT city, CAST(wthr_date AS DATE) AS day, count(DISTINCT name) AS hotel_count, avg(avg_tmpr_c) AS avg_tmpr,
       max(avg_tmpr_c) AS max_tmpr, min(avg_tmpr_c) AS min_tmpr
FROM hotel_weather GROUP BY 1, 2
"""

TOP_CITIES_SQL = """
SELECT city, count(DISTINCT name) AS distinct_hotel_count FROM hotel_weather WHERE city IS NOT NULL
GROUP BY city ORDER BY distinct_hotel_count DESC, city LIMIT 10
"""

TOP_CITY_SERIES_SQL = f"""
SELECT city, CAST(wthr_date AS DATE) AS day, count(DISTINCT name) AS hotel_count, avg(avg_tmpr_c) AS avg_tmpr,
       max(avg_tmpr_c) AS max_tmpr, min(avg_tmpr_c) AS min_tmpr
FROM hotel_weather WHERE city IN (SELECT city FROM ({TOP_CITIES_SQL})) GROUP BY 1, 2
"""
