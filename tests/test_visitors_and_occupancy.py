"""Ways through the site, linked accounts, user history, nearest weather and forecasts on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from staylens.plans import occupancy, visitors
from staylens.sources.tables import read_table
from tests.conftest import rows_of


def _clicks(spark, rows):
    """Click records from made-up (userid, ip, seconds after midnight, request)."""
    typed = spark.createDataFrame([(*row, n) for n, row in enumerate(rows)], "userid long, ip string, at long, request string, offset long")
    value = F.to_json(F.struct("userid", "ip", "request")).alias("value")
    return typed.select(value, F.lit(0).alias("partition"), "offset", F.timestamp_seconds(F.col("at") + 1_772_409_600).alias("rowtime"))


def test_steps_between_pages_follow_a_session_through_time_slices(spark):
    page = "GET /{}.html?x=1 HTTP/1.1".format
    rows = [
        # Over two minutes between a and b, kept together by clicks on pictures.
        *[(1, "i", 0, page("a")), *((1, "i", at, "GET /logo.png HTTP/1.1") for at in range(25, 126, 25)), (1, "i", 130, page("b"))],
        # A pause of 31 s at a minute's end, a new session that starts with a picture, and one more page.
        *[(2, "i", 58, page("a")), (2, "i", 89, "GET /logo.png"), (2, "i", 95, page("b")), (2, "i", 125, page("b")), (2, "i", 125, page("b"))],
        # Exactly 30 s between two pages of different minutes.
        *[(3, "i", 59, page("a")), (3, "i", 89, page("b"))],
    ]
    for slice_s in (1, 60, 86_400):
        found = visitors.page_transitions(_clicks(spark, rows), slice_s=slice_s)
        assert rows_of(found.collect()) == [("/a.html", "/b.html", 2, 2), ("/b.html", "/b.html", 1, 1)]


def test_accounts_are_linked_through_others_but_not_across_hours(spark):
    rows = [(5, "a", 0, ""), (4, "a", 3599, ""), (4, "b", 7200, ""), (3, "b", 7201, ""), (2, "a", 3600, ""), (1, "", 0, ""), (None, "a", 0, "")]
    found = visitors.linked_accounts(_clicks(spark, rows * 2))
    assert rows_of(found.collect()) == [(2, 2, 1), (3, 3, 3), (4, 3, 3), (5, 3, 3)]


def test_user_history_joins_repeats_and_ends_at_deletions(spark):
    gone, bern, rome = (None, None), ("ann", "Bern"), ("ann", "Rome")
    days = [(1, *bern), (2, *bern), (3, *gone), (4, *gone), (5, *bern), (6, *rome), (6, *gone), (6, *bern), (9, *rome)]
    rows = [(7, day, n, *record) for n, (day, *record) in enumerate(days)]
    updates = spark.createDataFrame(rows, "user_id long, day int, offset long, username string, city string").selectExpr(
        "*", "timestamp(date_add('2026-03-01', day)) as rowtime", "null as registered_at", "null as first_name", "null as last_name", "null as level"
    )
    versions = visitors.user_history(updates).selectExpr("city", "day(valid_from) - 1", "day(valid_to) - 1")
    assert rows_of(versions.collect()) == rows_of([("Bern", 1, 3), ("Bern", 5, 9), ("Rome", 9, None)])


def test_forecast_is_learned_from_earlier_bookings_and_beats_what_is_booked(spark, sf001):
    bookings = read_table(spark, sf001, "bookings")
    forecast = occupancy.occupancy_forecast(bookings).cache()
    error = forecast.agg(*[F.sqrt(F.avg(F.pow(F.col(guess) - F.col("actual"), 2))) for guess in ("forecast", "booked")]).first()
    assert error[0] <= 0.8 * error[1]
    earlier = occupancy.occupancy_forecast(bookings.where("date_time < '2025-08-01'"))
    assert rows_of(earlier.drop("actual").collect()) == rows_of(forecast.drop("actual").collect())
    assert occupancy.occupancy_forecast(bookings.limit(0)).isEmpty()
