"""Operators on small rows built here, including the edge cases each query must handle."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.operators.changelog import asof_lookup, asof_values, latest_by_key, version_intervals
from staylens.operators.lookup import bounded_broadcast, lookup_size
from staylens.operators.months import explode_months
from staylens.operators.ranking import top_k_per_group
from staylens.operators.rollups import bucket_series
from staylens.operators.ordered import exact_quantiles, range_count, running_totals, value_sums
from staylens.operators.windows import hopping_count, sessionize, windowed_agg
from staylens.plans import marts
from staylens.plans.wine import exact_auc

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_sessions_split_on_gaps_over_30s(spark):
    df = spark.createDataFrame([("u", ts(0)), ("u", ts(30)), ("u", ts(61))], "k string, t timestamp")
    out = sorted((r.session_end, r.events) for r in sessionize(df, ["k"], "t", 30).collect())
    assert out == [(ts(30), 2), (ts(61), 1)]


def test_sessions_across_slices_equal_a_plain_scan(spark):
    # a busy key whose sessions cross many time slices, and a sparse one
    times = [i * 7 for i in range(400)] + [4000 + i * 45 for i in range(20)] + [9000, 9029.5, 9100]
    rows = [("busy", ts(t)) for t in times] + [("quiet", ts(t * 3)) for t in range(0, 300, 50)]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    got = sorted((r.k, r.session_start, r.session_end, r.events) for r in sessionize(df, ["k"], "t", 30, slice_s=60).collect())
    expected = []
    for key in ("busy", "quiet"):
        pts = sorted(t for k, t in rows if k == key)
        start = prev = pts[0]
        n = 1
        for p in pts[1:]:
            if (p - prev).total_seconds() > 30:
                expected.append((key, start, prev, n))
                start, n = p, 0
            n += 1
            prev = p
        expected.append((key, start, prev, n))
    assert got == sorted(expected)
    assert sum(e[3] for e in got) == len(rows)


def test_window_boundary_goes_to_later_window(spark):
    df = spark.createDataFrame([("u", ts(60))], "k string, t timestamp")
    out = windowed_agg(df, ["k"], "t", 60, [F.count(F.lit(1)).alias("n")]).collect()
    assert [r.event_ts for r in out] == [ts(60)]


def test_hopping_window_copies_one_event_into_twelve(spark):
    df = spark.createDataFrame([("u", ts(7))], "k string, t timestamp")
    assert windowed_agg(df, ["k"], "t", 60, [F.count(F.lit(1)).alias("n")], slide_s=5).count() == 12


def test_latest_by_key_applies_updates_and_deletes(spark):
    rows = [(1, "a", 0), (1, "b", 1), (1, None, 2), (2, "x", 0), (2, "y", 3), (3, None, 0), (3, "z", 1)]
    df = spark.createDataFrame(rows, "k int, v string, o long")
    out = sorted(tuple(r) for r in latest_by_key(df, ["k"], ["o"], ["v"]).collect())
    assert out == [(2, "y"), (3, "z")]


def test_asof_lookup_sees_version_at_event_time(spark):
    # User versions and clicks made up for this test; the last version is a deletion.
    versions = spark.createDataFrame(
        [(1, ts(0), 0, "a"), (1, ts(100), 1, "b"), (1, ts(100), 2, "c"), (1, ts(200), 3, None)], "k int, vt timestamp, o long, v string"
    )
    events = spark.createDataFrame([(1, ts(-5)), (1, ts(50)), (1, ts(100)), (1, ts(150)), (1, ts(250)), (None, ts(50))], "ek int, et timestamp")
    out = asof_lookup(events, "ek", "et", version_intervals(versions, "k", "vt", "o", ["v"]), "k", ["v"])
    got = sorted(((r.et - T0).total_seconds(), r.ek or 0, r.v or "") for r in out.collect())
    assert got == [(-5, 1, ""), (50, 0, ""), (50, 1, "a"), (100, 1, "c"), (150, 1, "c"), (250, 1, "")]


def test_top_k_ties_keep_lowest_ids(spark):
    df = spark.createDataFrame([(m, i, 5) for m in ("2025-1",) for i in range(11, 0, -1)], "m string, id int, cnt int")
    out = top_k_per_group(df, ["m"], [F.col("cnt").desc(), F.col("id").asc()], 10, "r")
    assert sorted(r.id for r in out.collect()) == list(range(1, 11))


def test_months_touched(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2017, 8, 1), dt.date(2017, 9, 5)), (2, dt.date(2017, 12, 28), dt.date(2018, 1, 2))], "id int, ci date, co date"
    )
    out = sorted((r.id, r.month_start) for r in explode_months(df, "ci", "co").collect())
    assert out == [(1, dt.date(2017, 8, 1)), (1, dt.date(2017, 9, 1)), (2, dt.date(2017, 12, 1)), (2, dt.date(2018, 1, 1))]


def _bookings(spark, rows):
    cols = "id bigint, hotel_id bigint, srch_ci string, srch_co string"
    return spark.createDataFrame(rows, cols)


def test_reversed_and_unreadable_stays_have_no_months(spark):
    b = _bookings(spark, [(1, 5, "2025-06-10", "2025-06-01"), (2, 5, "2025-02-30", "2025-03-02"), (3, None, "2025-06-01", "2025-06-02")])
    assert marts.stay_months(b).count() == 0


def test_long_stay_weather_edges(spark):
    b = _bookings(spark, [(1, 7, "2025-06-01", "2025-06-07"), (2, 7, "2025-06-01", "2025-06-08"), (2, 7, "2025-06-01", "2025-06-08")])
    hw = spark.createDataFrame(
        [(7, 10.0, "2025-06-02"), (7, 12.0, "2025-06-02"), (7, 20.0, "2025-06-08"), (7, None, "2025-06-01")],
        "id bigint, avg_tmpr_c double, wthr_date string",
    )
    out = marts.long_stay_weather(b, hw).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.id, r.avg_tmpr, r.fd_tmpr, r.ld_tmpr, r.trend) == (2, 15.5, None, 20.0, None)


def test_bucket_series_keeps_top_ten_and_empty_buckets(spark):
    rows = [(400 + s, ts(60 * (s % 3)), s) for s in range(1, 12)]
    df = spark.createDataFrame(rows, "status int, event_ts timestamp, errors long")
    out = bucket_series(df, "event_ts", "errors", F.max, "max_errors", 60, T0, T0 + dt.timedelta(minutes=5), top=["status"])
    got = out.collect()
    assert sorted({r.status for r in got}) == list(range(402, 412))
    assert len(got) == 10 * 5
    assert sum(r.max_errors is None for r in got) == 10 * 4


def test_exact_auc_against_pair_count(spark):
    rows = [(0.1, 0), (0.4, 1), (0.4, 0), (0.35, 1), (0.8, 1), (0.2, 0), (0.8, 0)]
    out = exact_auc(spark.createDataFrame(rows, "s double, y int"), [], "s", "y").first()
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert abs(out.auc - wins / (len(pos) * len(neg))) < 1e-12


def test_exact_auc_all_equal_and_one_class(spark):
    same = exact_auc(spark.createDataFrame([(0.5, 0), (0.5, 1)], "s double, y int"), [], "s", "y").first()
    one = exact_auc(spark.createDataFrame([(0.5, 1), (0.7, 1)], "s double, y int"), [], "s", "y").first()
    assert same.auc == 0.5 and one.auc is None


def test_version_intervals_across_slices_match_a_plain_scan(spark):
    # Versions made up for this test: one key with many versions over several days, ties included.
    rows = [(1, ts(h * 3600), h, f"v{h}") for h in range(0, 100, 3)] + [(1, ts(7200), 99, "tie")] + [(2, ts(10), 0, "only")]
    versions = spark.createDataFrame(rows, "k int, vt timestamp, o long, v string")
    got = sorted((r.k, r.valid_from, r.valid_to, r.v) for r in version_intervals(versions, "k", "vt", "o", ["v"], slice_s=6 * 3600).collect())
    expected = []
    for key in (1, 2):
        mine = sorted((t, o, v) for k, t, o, v in rows if k == key)
        for i, (t, o, v) in enumerate(mine):
            expected.append((key, t, mine[i + 1][0] if i + 1 < len(mine) else None, v))
    assert got == sorted(expected, key=lambda r: (r[0], r[1], r[2] or dt.datetime.max, r[3]))


def _skewed_sides(spark):
    # key "hot" holds most rows on both sides; "lonely" has no right rows; NULL keys never match;
    # the left repeats one row exactly, the right has a key no left row has
    left = [("hot", i % 7) for i in range(40)] + [("hot", 3), ("warm", 1), ("warm", 2), ("lonely", 5), (None, 6), (None, 6)]
    right = [("hot", f"h{i}") for i in range(9)] + [("warm", "w1"), ("unused", "u1"), (None, "n1")]
    return (
        spark.createDataFrame(left, "lk string, lv int"),
        spark.createDataFrame(right, "rk string, rv string"),
        left,
        right,
    )


def _spark_percentile(values, p):
    vals = sorted(values)
    pos = (len(vals) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi or vals[lo] == vals[hi]:
        return vals[lo]
    return (hi - pos) * vals[lo] + (pos - lo) * vals[hi]


def _ordered_rows():
    # group "a": many values with ties; "b": one repeated value; "c": two values; NULL values are skipped
    rows = [("a", float((i * 37) % 101) / 4) for i in range(300)] + [("a", 5.0)] * 7 + [("a", None)]
    rows += [("b", 2.5)] * 4 + [("c", 1.0), ("c", 9.0), ("c", None)]
    # a NULL group is a group of its own
    rows += [(None, 3.0), (None, 1.0), (None, 3.0)]
    return rows


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_running_totals_equal_a_plain_scan(spark, ranges):
    rows = _ordered_rows()
    df = spark.createDataFrame(rows, "g string, v double")
    per_value = value_sums(df, ["g"], "v", {"cnt": F.lit(1)})
    got = {(r.g, r.v): (r.cnt, r.cnt_before, r.cnt_total) for r in running_totals(per_value, ["g"], "v", ["cnt"], ranges).collect()}
    expected = {}
    for g, v in rows:
        if v is None:
            continue
        same = [x for k, x in rows if k == g and x is not None]
        expected[(g, v)] = (same.count(v), sum(1 for x in same if x < v), len(same))
    assert got == expected


@pytest.mark.parametrize("ranges", [1, 5])
def test_exact_quantiles_match_spark_percentile(spark, ranges):
    rows = _ordered_rows()
    df = spark.createDataFrame(rows, "g string, v double")
    counted = running_totals(value_sums(df, ["g"], "v", {"cnt": F.lit(1)}), ["g"], "v", ["cnt"], ranges)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r.g: (r.n, *[r[f"q{i}"] for i in range(len(probs))]) for r in exact_quantiles(counted, ["g"], "v", "cnt", probs).collect()}
    for g in ("a", "b", "c", None):
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g][0] == len(vals)
        assert got[g][1:] == pytest.approx([_spark_percentile(vals, p) for p in probs])


def test_asof_values_equal_a_plain_scan(spark):
    # key 1 changes often across many slices, with two versions at one instant and a deletion;
    # key 2 has one version; key 3 none; events come before, at and after version times; one event has no key
    versions = [(1, ts(t), o, f"n{o}") for o, t in enumerate(range(0, 2000, 37))]
    versions += [(1, ts(500), 900, "late-offset"), (1, ts(1500), 901, None), (1, ts(1600), 902, "back")]
    versions += [(2, ts(100), 0, "only")]
    events = [(i, k, ts(t)) for i, (k, t) in enumerate([(1, t) for t in range(-50, 2100, 13)] + [(1, 500), (2, 99), (2, 100), (2, 5000), (3, 10), (None, 10)])]
    vdf = spark.createDataFrame(versions, "k int, t timestamp, o int, name string")
    edf = spark.createDataFrame(events, "id int, k int, t timestamp")
    for slice_s in (60, 600, 100000):
        got = {r.id: r.name for r in asof_values(edf, "k", "t", vdf, "k", "t", "o", ["name"], slice_s).collect()}
        expected = {}
        for i, k, t in events:
            seen = [v for v in versions if k is not None and v[0] == k and v[1] <= t]
            expected[i] = max(seen, key=lambda v: (v[1], v[2]))[3] if seen else None
        assert got == expected, slice_s


_keys = st.sampled_from(["x", "y", "z", None])


def _broadcast_hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_bounded_broadcast_checks_rows_and_bytes(spark):
    lookup = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "code int, text string")
    rows, size = lookup_size(lookup, 1000)
    assert rows == 50 and size > 50 * 100
    assert _broadcast_hinted(bounded_broadcast(lookup, 1000))
    assert not _broadcast_hinted(bounded_broadcast(lookup, 49))
    assert not _broadcast_hinted(bounded_broadcast(lookup, 1000, max_bytes=1000))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    versions=st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(0, 400), st.integers(0, 50), st.sampled_from(["p", "q", None])), max_size=15),
    events=st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(-20, 420)), max_size=20),
    slice_s=st.sampled_from([7, 60, 1000]),
)
def test_asof_values_property(spark, versions, events, slice_s):
    vrows = [(k, ts(t), o, v) for k, t, o, v in versions]
    erows = [(i, k, ts(t)) for i, (k, t) in enumerate(events)]
    vdf = spark.createDataFrame(vrows, "k int, t timestamp, o int, name string")
    edf = spark.createDataFrame(erows, "id int, k int, t timestamp")
    got = {r.id: r.name for r in asof_values(edf, "k", "t", vdf, "k", "t", "o", ["name"], slice_s).collect()}
    expected = {}
    for i, k, t in erows:
        seen = [v for v in vrows if k is not None and v[0] == k and v[1] <= t]
        # among versions at the same time and offset the tie is open; only check unambiguous cases
        if seen:
            top = max(seen, key=lambda v: (v[1], v[2]))
            ties = {v[3] for v in seen if (v[1], v[2]) == (top[1], top[2])}
            expected[i] = top[3] if len(ties) == 1 else got.get(i)
        else:
            expected[i] = None
    assert got == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(-5, 30).map(float))), min_size=1, max_size=60),
    ranges=st.integers(1, 9),
)
def test_exact_quantiles_property(spark, rows, ranges):
    df = spark.createDataFrame(rows, "g string, v double")
    counted = running_totals(value_sums(df, ["g"], "v", {"cnt": F.lit(1)}), ["g"], "v", ["cnt"], ranges)
    probs = [0.1, 0.25, 0.5, 0.9]
    got = {r.g: [r[f"q{i}"] for i in range(len(probs))] for r in exact_quantiles(counted, ["g"], "v", "cnt", probs).collect()}
    for g in {k for k, v in rows if v is not None}:
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == pytest.approx([_spark_percentile(vals, p) for p in probs])


def test_range_count_follows_the_largest_group(spark):
    rows = [("a", float(i)) for i in range(300)] + [("b", 1.0)]
    per_value = value_sums(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", {"cnt": F.lit(1)})
    assert range_count(per_value, ["g"], 1_000_000) == 1
    assert range_count(per_value, ["g"], 10) == 30
    assert range_count(per_value, ["g"], 1) == 300
    assert range_count(per_value, [], 100) == 4


@pytest.mark.parametrize("length_s,slide_s", [(60, 5), (60, 20), (30, 30)])
def test_bucketed_hopping_count_equals_spark_hopping_windows(spark, length_s, slide_s):
    # a busy key with events on and around window boundaries, and a sparse key
    times = [0, 4.999, 5, 19.5, 20, 59.999, 60, 61, 119, 120, 300.25] + [i * 1.7 for i in range(100)]
    rows = [("busy", ts(t)) for t in times] + [("quiet", ts(t)) for t in (7, 400)]
    df = spark.createDataFrame(rows, "k string, t timestamp")
    got = sorted(tuple(r) for r in hopping_count(df, ["k"], "t", length_s, slide_s, "n").collect())
    native = windowed_agg(df, ["k"], "t", length_s, [F.count(F.lit(1)).alias("n")], slide_s=slide_s if slide_s < length_s else None)
    assert got == sorted(tuple(r) for r in native.collect())
