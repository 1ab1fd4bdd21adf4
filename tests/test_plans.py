"""Physical plans: no Python or cartesian steps, filters reach the scan, top-k limits before the shuffle."""

from __future__ import annotations

import datetime as dt

import pytest

from staylens.jobs import clicks as click_jobs
from staylens.operators.rollups import in_range
from staylens.plans import clicks as clicks_plan
from staylens.plans import marts, wine
from staylens.sources.tables import read_table
from tests.conftest import rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: marts.busiest_hotels(read_table(s, d, "bookings")),
        lambda s, d: marts.hottest_hotels(read_table(s, d, "hotel_weather")),
        lambda s, d: marts.long_stay_weather(read_table(s, d, "bookings"), read_table(s, d, "hotel_weather")),
        lambda s, d: click_jobs.user_sessions(s, d),
        lambda s, d: click_jobs.asof_user_clickstream(s, d),
        lambda s, d: click_jobs.asof_error_codes(s, d),
        lambda s, d: wine.feature_box_stats(read_table(s, d, "wine_red"), read_table(s, d, "wine_white")),
        lambda s, d: wine.feature_auc(read_table(s, d, "wine_red"), read_table(s, d, "wine_white")),
    ],
)
def test_no_python_or_cartesian_steps(spark, sf001, build):
    plan = _plan(build(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_top_k_limits_before_shuffle(spark, sf001):
    df = marts.busiest_hotels(read_table(spark, sf001, "bookings"))
    df.collect()
    plan = _plan(df)
    # the partial limit runs before the shuffle, so each task ships at most k rows per month
    assert "row_number(), 10, Partial" in plan and "row_number(), 10, Final" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = marts.hottest_hotels(read_table(spark, sf001, "hotel_weather"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(avg_tmpr_c)]" in plan
    assert "ReadSchema: struct<id:bigint,avg_tmpr_c:double,year:int,month:int>" in plan


def test_session_scan_starts_before_the_oldest_open_session(spark):
    # Made up: user 1 clicks every 20 s for three hours up to the start, user 2 last clicked long before, user 3 begins at the start.
    start = dt.datetime(2026, 3, 5)
    clicks = [(1, start - dt.timedelta(seconds=20 * n)) for n in range(-3, 540)] + [(2, start - dt.timedelta(days=2)), (3, start)]
    rows = [(f'{{"userid": {user}}}', offset, at.isoformat(" ")) for offset, (user, at) in enumerate(clicks)]
    records = spark.createDataFrame(rows, "value string, offset long, at string").selectExpr("value", "0 as partition", "offset", "timestamp(at) as rowtime")
    users = spark.range(1, 4).selectExpr(
        "id as user_id", "id as registered_at", "concat('u', id) as username", "'' as first_name", "'' as last_name", "'' as city", "'' as level", "id as offset"
    )
    since = clicks_plan.open_sessions_since(records, users, start)
    assert since == start - dt.timedelta(hours=4)
    every = clicks_plan.user_sessions(clicks_plan.user_clickstream(records, users))
    bounded = clicks_plan.user_sessions(clicks_plan.user_clickstream(in_range(records, "rowtime", since, start + dt.timedelta(days=1)), users))
    assert rows_of(bounded.collect()) == rows_of(in_range(every, "event_ts", start, start + dt.timedelta(days=1)).collect())
    assert clicks_plan.open_sessions_since(records.where("offset > 600"), users, start) == start - dt.timedelta(hours=1)


def test_session_dashboard_scan_has_a_lower_time_bound(spark, sf001):
    assert "GreaterThanOrEqual(rowtime," in _plan(click_jobs._session_clicks(spark, sf001))
