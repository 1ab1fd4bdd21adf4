"""Monthly hotel marts: temperature rankings, busiest hotels and long-stay weather.

All marts are lazy plans; the jobs that persist them live in
``staylens.jobs.marts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import month_key, parse_date
from staylens.operators.months import explode_months, month_spine
from staylens.operators.ranking import top_k_per_group
from staylens.plans.stays import long_stays, stays


def _monthly_ranking(agg: DataFrame, value: str, k: int) -> DataFrame:
    ranked = top_k_per_group(agg, ["year", "month"], [F.col(value).desc(), F.col("id").asc()], k, "temp_rank")
    return ranked.select(
        F.col("temp_rank").cast("int"),
        F.col("id"),
        F.concat(F.col("year").cast("string"), F.lit("_"), F.col("month").cast("string")).alias("y_m"),
        F.col(value),
    )


def hottest_hotels(hotel_weather: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` hotels with the highest daily mean temperature (ties by id)."""
    agg = (
        hotel_weather.where(F.col("avg_tmpr_c").isNotNull())
        .groupBy("year", "month", "id")
        .agg(F.max("avg_tmpr_c").alias("avg_tmpr_c"))
    )
    return _monthly_ranking(agg, "avg_tmpr_c", k)


def temperature_swing(hotel_weather: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` hotels with the largest max-minus-min daily temperature."""
    agg = (
        hotel_weather.where(F.col("avg_tmpr_c").isNotNull())
        .groupBy("year", "month", "id")
        .agg((F.max("avg_tmpr_c") - F.min("avg_tmpr_c")).alias("tmpr_diff"))
    )
    return _monthly_ranking(agg, "tmpr_diff", k)


def booking_date_bounds(bookings: DataFrame) -> DataFrame:
    """Earliest readable check-in and latest readable check-out (one row)."""
    return bookings.agg(
        F.min(parse_date("srch_ci")).alias("min_d"),
        F.max(parse_date("srch_co")).alias("max_d"),
    )


def booking_month_spine(bookings: DataFrame) -> DataFrame:
    """Every calendar month between the booking date bounds, with its ``yyyy-M`` key."""
    spine = month_spine(booking_date_bounds(bookings), "min_d", "max_d")
    return spine.select("month_start", month_key("month_start").alias("m"))


def stay_months(bookings: DataFrame) -> DataFrame:
    """One row per (stay, calendar month it touches)."""
    return explode_months(stays(bookings), "ci", "co").select("id", "hotel_id", "month_start")


def hotel_month_visits(bookings: DataFrame) -> DataFrame:
    """Stays per (month, hotel), a stay counting in every month it touches."""
    counts = stay_months(bookings).groupBy("month_start", "hotel_id").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(month_key("month_start").alias("m"), "hotel_id", "cnt")


def busiest_hotels(bookings: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` hotels with the most stays (ties by hotel id)."""
    counts = stay_months(bookings).groupBy("month_start", "hotel_id").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = top_k_per_group(counts, ["month_start"], [F.col("cnt").desc(), F.col("hotel_id").asc()], k, "busy_rank")
    return ranked.select(
        F.col("busy_rank").cast("int"), month_key("month_start").alias("m"), "hotel_id", "cnt"
    )


def daily_readings(hotel_weather: DataFrame) -> DataFrame:
    """One mean temperature per (hotel id, day) from the non-NULL readings."""
    return (
        hotel_weather.where(F.col("avg_tmpr_c").isNotNull())
        .select(F.col("id").alias("hotel_id"), parse_date("wthr_date").alias("wthr_date"), "avg_tmpr_c")
        .groupBy("hotel_id", "wthr_date")
        .agg(F.avg("avg_tmpr_c").alias("avg_tmpr_c"))
    )


def long_stay_readings(bookings: DataFrame, hotel_weather: DataFrame, min_nights: int = 7) -> DataFrame:
    """Daily temperatures of each long stay's hotel from check-in to check-out, both included.

    Each stay is expanded into the calendar months it touches and joined
    with the daily readings on (hotel, month), keeping the days inside the
    stay.  Every stay-month meets at most 31 readings, a busy hotel's rows
    spread over its months, and even an absurdly long stay expands by
    months, not days.
    """
    months = explode_months(long_stays(bookings, min_nights), "ci", "co")
    daily = daily_readings(hotel_weather).withColumn("month_start", F.trunc("wthr_date", "MM"))
    joined = months.join(daily, ["hotel_id", "month_start"], "inner").where(F.col("wthr_date").between(F.col("ci"), F.col("co")))
    return joined.select("id", "hotel_id", "wthr_date", "avg_tmpr_c", "ci", "co")


def long_stay_weather(bookings: DataFrame, hotel_weather: DataFrame, min_nights: int = 7) -> DataFrame:
    """Per long stay with readings: mean, first-day and last-day temperature, and trend."""
    readings = long_stay_readings(bookings, hotel_weather, min_nights)
    agg = readings.groupBy("id").agg(
        F.avg("avg_tmpr_c").alias("avg_tmpr"),
        F.max(F.when(F.col("wthr_date") == F.col("ci"), F.col("avg_tmpr_c"))).alias("fd_tmpr"),
        F.max(F.when(F.col("wthr_date") == F.col("co"), F.col("avg_tmpr_c"))).alias("ld_tmpr"),
    )
    return agg.withColumn("trend", F.col("ld_tmpr") - F.col("fd_tmpr"))


# Reference SQL (DuckDB, tables as views under their own names) for the marts.
DATE_OK = "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND year(try_strptime({c}, '%Y-%m-%d')) >= 1)"


def _sql_date(c: str) -> str:
    return f"CASE WHEN {DATE_OK.format(c=c)} THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"


STAYS_SQL = f"""
WITH b AS (SELECT DISTINCT id, hotel_id, srch_ci, srch_co FROM bookings),
t AS (SELECT id, hotel_id, {_sql_date('srch_ci')} AS ci, {_sql_date('srch_co')} AS co FROM b)
SELECT id, hotel_id, ci, co, date_diff('day', ci, co) AS nights FROM t
WHERE hotel_id IS NOT NULL AND ci IS NOT NULL AND co IS NOT NULL AND co >= ci
"""

STAY_MONTHS_SQL = f"""
WITH s AS ({STAYS_SQL})
SELECT id, hotel_id, CAST(m AS DATE) AS month_start
FROM s, unnest(generate_series(date_trunc('month', ci), date_trunc('month', co), INTERVAL 1 MONTH)) AS u(m)
"""

HOTEL_MONTH_VISITS_SQL = f"""
WITH sm AS ({STAY_MONTHS_SQL})
SELECT CAST(year(month_start) AS VARCHAR) || '-' || CAST(month(month_start) AS VARCHAR) AS m, hotel_id, count(*) AS cnt
FROM sm GROUP BY month_start, hotel_id
"""

BUSIEST_HOTELS_SQL = f"""
WITH sm AS ({STAY_MONTHS_SQL}),
c AS (SELECT month_start, hotel_id, count(*) AS cnt FROM sm GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY cnt DESC, hotel_id) AS busy_rank FROM c)
SELECT CAST(busy_rank AS INTEGER) AS busy_rank,
       CAST(year(month_start) AS VARCHAR) || '-' || CAST(month(month_start) AS VARCHAR) AS m, hotel_id, cnt
FROM r WHERE busy_rank <= 10
"""

HOTTEST_HOTELS_SQL = """
WITH a AS (SELECT year, month, id, max(avg_tmpr_c) AS avg_tmpr_c FROM hotel_weather
           WHERE avg_tmpr_c IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY avg_tmpr_c DESC, id) AS temp_rank FROM a)
SELECT CAST(temp_rank AS INTEGER) AS temp_rank, id, CAST(year AS VARCHAR) || '_' || CAST(month AS VARCHAR) AS y_m, avg_tmpr_c
FROM r WHERE temp_rank <= 10
"""

TEMPERATURE_SWING_SQL = """
WITH a AS (SELECT year, month, id, max(avg_tmpr_c) - min(avg_tmpr_c) AS tmpr_diff FROM hotel_weather
           WHERE avg_tmpr_c IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY tmpr_diff DESC, id) AS temp_rank FROM a)
SELECT CAST(temp_rank AS INTEGER) AS temp_rank, id, CAST(year AS VARCHAR) || '_' || CAST(month AS VARCHAR) AS y_m, tmpr_diff
FROM r WHERE temp_rank <= 10
"""

BOOKING_DATE_BOUNDS_SQL = f"""
SELECT min({_sql_date('srch_ci')}) AS min_d, max({_sql_date('srch_co')}) AS max_d FROM bookings
"""

BOOKING_MONTH_SPINE_SQL = f"""
WITH b AS ({BOOKING_DATE_BOUNDS_SQL})
SELECT CAST(m AS DATE) AS month_start,
       CAST(year(m) AS VARCHAR) || '-' || CAST(month(m) AS VARCHAR) AS m
FROM b, unnest(generate_series(date_trunc('month', min_d), date_trunc('month', max_d), INTERVAL 1 MONTH)) AS u(m)
"""

LONG_STAY_READINGS_SQL = f"""
WITH s AS ({STAYS_SQL}),
l AS (SELECT * FROM s WHERE nights >= 7),
d AS (SELECT id AS hotel_id, {_sql_date('wthr_date')} AS wthr_date, avg(avg_tmpr_c) AS avg_tmpr_c
      FROM hotel_weather WHERE avg_tmpr_c IS NOT NULL GROUP BY 1, 2)
SELECT l.id, l.hotel_id, d.wthr_date, d.avg_tmpr_c
FROM l JOIN d ON l.hotel_id = d.hotel_id AND d.wthr_date BETWEEN l.ci AND l.co
"""

LONG_STAY_WEATHER_SQL = f"""
WITH s AS ({STAYS_SQL}),
l AS (SELECT * FROM s WHERE nights >= 7),
d AS (SELECT id AS hotel_id, {_sql_date('wthr_date')} AS wthr_date, avg(avg_tmpr_c) AS avg_tmpr_c
      FROM hotel_weather WHERE avg_tmpr_c IS NOT NULL GROUP BY 1, 2),
j AS (SELECT l.id, l.ci, l.co, d.wthr_date, d.avg_tmpr_c FROM l JOIN d
      ON l.hotel_id = d.hotel_id AND d.wthr_date BETWEEN l.ci AND l.co),
a AS (SELECT id, avg(avg_tmpr_c) AS avg_tmpr,
             max(CASE WHEN wthr_date = ci THEN avg_tmpr_c END) AS fd_tmpr,
             max(CASE WHEN wthr_date = co THEN avg_tmpr_c END) AS ld_tmpr
      FROM j GROUP BY id)
SELECT id, avg_tmpr, fd_tmpr, ld_tmpr, ld_tmpr - fd_tmpr AS trend FROM a
"""


def hotel_reading_gaps(hotel_weather: DataFrame) -> DataFrame:
    """Per hotel and month with readings: days of the month without a (non-NULL) reading."""
    days = hotel_weather.where(F.col("avg_tmpr_c").isNotNull()).select(F.col("id"), parse_date("wthr_date").alias("d")).where(F.col("d").isNotNull())
    per_month = days.groupBy("id", F.trunc("d", "MM").alias("month_start")).agg(F.count_distinct("d").alias("days_with_reading"))
    in_month = F.dayofmonth(F.last_day(F.col("month_start")))
    return per_month.select(
        "id",
        month_key("month_start").alias("m"),
        F.col("days_with_reading").cast("bigint"),
        (in_month - F.col("days_with_reading")).cast("bigint").alias("missing_days"),
    )


HOTEL_READING_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT id, {_sql_date('wthr_date')} AS d FROM hotel_weather WHERE avg_tmpr_c IS NOT NULL),
m AS (SELECT id, date_trunc('month', d) AS ms, count(*) AS days_with_reading FROM d WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT id, CAST(year(ms) AS VARCHAR) || '-' || CAST(month(ms) AS VARCHAR) AS m, days_with_reading,
       day(last_day(ms)) - days_with_reading AS missing_days
FROM m
"""

HOTEL_MARTS_SQL = f"""
SELECT 'hotel_weather' AS table_name, count(*) AS rows FROM hotel_weather UNION ALL SELECT 'bookings', count(*) FROM bookings
UNION ALL SELECT 'hottest_hotels', count(*) FROM ({HOTTEST_HOTELS_SQL}) UNION ALL SELECT 'temperature_swing', count(*) FROM ({TEMPERATURE_SWING_SQL})
UNION ALL SELECT 'busiest_hotels', count(*) FROM ({BUSIEST_HOTELS_SQL}) UNION ALL SELECT 'long_stay_weather', count(*) FROM ({LONG_STAY_WEATHER_SQL})
"""
