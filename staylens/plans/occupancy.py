"""Occupied rooms per hotel and night, as they are and as the bookings made so far let expect."""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import parse_date, parse_utc_timestamp
from staylens.plans.marts import STAYS_SQL
from staylens.plans.stays import unique_bookings


def nights_taken(bookings: DataFrame, columns: list[str]) -> DataFrame:
    """hotel_id, night and ``columns`` for every night of every stay, from check-in to the one before check-out."""
    copies = unique_bookings(bookings, ["id", "hotel_id", "srch_ci", "srch_co", *columns]).where("hotel_id is not null")
    stays = copies.withColumns({"ci": parse_date("srch_ci"), "co": parse_date("srch_co")}).where("co > ci")
    return stays.select("hotel_id", F.explode(F.sequence("ci", F.date_sub("co", 1))).alias("night"), *columns)


def hotel_occupancy(bookings: DataFrame) -> DataFrame:
    """Stays, rooms and guests per hotel and night."""
    taken = nights_taken(bookings, ["srch_rm_cnt", "srch_adults_cnt", "srch_children_cnt"])
    return taken.groupBy("hotel_id", "night").agg(
        F.count("*").alias("stays"), F.sum("srch_rm_cnt").alias("rooms"), F.sum(F.col("srch_adults_cnt") + F.col("srch_children_cnt")).alias("guests")
    )


def occupancy_forecast(bookings: DataFrame, cut_off: dt.date = dt.date(2025, 8, 1), days: int = 92, learn_days: int = 56) -> DataFrame:
    """Rooms per hotel and night for ``days`` nights from ``cut_off``: booked before it, forecast, and actually taken.

    What is still to come for a night is the hotel's usual number of rooms
    times the share of rooms that are usually booked so late. Both are
    learned from the last ``learn_days`` nights before the cut-off and from
    bookings made before it. The share is one curve for all hotels, because
    most of them have too few bookings for one of their own.
    """
    first = F.lit(cut_off)
    taken = nights_taken(bookings, ["date_time", "srch_rm_cnt"]).withColumn("booked_at", parse_utc_timestamp("date_time"))
    known = taken.where(F.col("booked_at") < first)

    past = known.where((F.col("night") < first) & (F.col("night") >= F.date_sub(first, learn_days)))
    usual = past.groupBy("hotel_id").agg((F.sum("srch_rm_cnt") / learn_days).alias("usual"))
    # Rooms by how many days ahead they were booked: at most days + 1 rows, all longer times being one.
    ahead = F.greatest(F.lit(0), F.least(F.datediff("night", "booked_at"), F.lit(days)))
    by_lead = {row.ahead: row.rooms for row in past.groupBy(ahead.alias("ahead")).agg(F.sum("srch_rm_cnt").alias("rooms")).collect()}
    so_late = list(accumulate(by_lead.get(lead, 0) for lead in range(days)))
    share = F.array(*[F.lit(rooms / max(sum(by_lead.values()), 1)) for rooms in so_late])

    coming = taken.where((F.col("night") >= first) & (F.col("night") < F.date_add(first, days)))
    rooms = coming.groupBy("hotel_id", "night").agg(
        F.sum(F.when(F.col("booked_at") < first, F.col("srch_rm_cnt"))).alias("booked"), F.sum("srch_rm_cnt").alias("actual")
    )
    nights = known.select("hotel_id").distinct().withColumn("night", F.explode(F.sequence(first, F.date_add(first, days - 1))))
    joined = nights.join(rooms, ["hotel_id", "night"], "left").join(usual, "hotel_id", "left").fillna(0, ["booked", "actual", "usual"])
    expected = F.col("booked") + F.col("usual") * share[F.datediff("night", first)]
    return joined.select("hotel_id", "night", "booked", expected.alias("forecast"), "actual")


_NIGHTS_SQL = f"""
SELECT hotel_id, unnest(generate_series(ci, co - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS night, b.* EXCLUDE (id)
FROM ({STAYS_SQL}) JOIN (SELECT DISTINCT id, date_time, srch_rm_cnt, srch_adults_cnt, srch_children_cnt FROM bookings) b USING (id) WHERE co > ci
"""

HOTEL_OCCUPANCY_SQL = f"""
SELECT hotel_id, night, count(*) AS stays, sum(srch_rm_cnt)::BIGINT AS rooms, sum(srch_adults_cnt + srch_children_cnt)::BIGINT AS guests
FROM ({_NIGHTS_SQL}) GROUP BY 1, 2
"""

OCCUPANCY_FORECAST_SQL = f"""
WITH n AS (SELECT hotel_id, night, srch_rm_cnt AS rooms, try_strptime(date_time, '%Y-%m-%d %H:%M:%S') AS t FROM ({_NIGHTS_SQL})),
past AS (SELECT *, night - t::DATE AS ahead FROM n WHERE t < DATE '2025-08-01' AND night >= DATE '2025-08-01' - 56 AND night < DATE '2025-08-01'),
usual AS (SELECT hotel_id, sum(rooms) / 56 AS usual FROM past GROUP BY 1),
share AS (SELECT d, coalesce((SELECT sum(rooms) FROM past WHERE ahead <= d) / (SELECT sum(rooms) FROM past), 0) AS share FROM range(92) r(d)),
r AS (SELECT hotel_id, night, sum(rooms) FILTER (t < DATE '2025-08-01') AS booked, sum(rooms) AS actual FROM n GROUP BY 1, 2)
SELECT h.hotel_id, DATE '2025-08-01' + d::INT AS night, coalesce(booked, 0)::BIGINT AS booked,
       coalesce(booked, 0) + coalesce(usual, 0) * share AS forecast, coalesce(actual, 0)::BIGINT AS actual
FROM (SELECT DISTINCT hotel_id FROM n WHERE t < DATE '2025-08-01') h CROSS JOIN share
LEFT JOIN r ON r.hotel_id = h.hotel_id AND r.night = DATE '2025-08-01' + d::INT LEFT JOIN usual ON usual.hotel_id = h.hotel_id
"""
