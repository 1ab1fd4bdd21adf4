"""Column expressions: geohash, strict dates, stay classes and tolerant JSON fields."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from staylens.functions.dates import parse_date, parse_utc_timestamp
from staylens.functions.json_fields import field, integer, json_object
from staylens.functions.stays import stay_category

# (stored latitude, stored longitude, hash of the swapped and clamped pair, standard hash)
GOLDEN = [
    (76.9457275, 43.2363924, "txwt", "uvwt"),
    (71.4306682, 51.1282205, "v94f", "vhsq"),
    (42.183544, -122.663345, "hbjb", "9r2z"),
    (18.6251, -111.09, "h2j0", "9e31"),
    (18.6305, -111.042, "h2j0", "9e31"),
    (79.9457275, 43.2363924, "tz8v", "uynw"),
]


def test_parse_date_rejects_junk(spark):
    # Junk date strings made up for this test.
    values = ["2025-06-05", "2025-02-30", "0000-00-00", "0000-05-10", "2025-13-01", "2025-6-5", "", "n/a", "null", None, "2025-06-05x"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = [r.d for r in df.select(parse_date("s").alias("d")).collect()]
    assert out == [dt.date(2025, 6, 5)] + [None] * 10


def test_parse_timestamp_is_utc(spark):
    df = spark.createDataFrame([("2025-06-05 10:11:12",), ("2025-02-30 00:00:00",), ("2025-06-05",)], "s string")
    out = df.select(F.unix_seconds(parse_utc_timestamp("s")).alias("t")).collect()
    assert out[0].t == int(dt.datetime(2025, 6, 5, 10, 11, 12, tzinfo=dt.timezone.utc).timestamp())
    assert out[1].t is None and out[2].t is None


def test_stay_category_edges(spark):
    nights = [-1, 0, None, 1, 4, 5, 10, 11, 14, 15, 40]
    df = spark.createDataFrame([(n,) for n in nights], "n int")
    out = [r.c for r in df.select(stay_category(F.col("n")).alias("c")).collect()]
    assert out == ["Erroneus data"] * 3 + ["Short stay"] * 2 + ["Standard stay"] * 2 + ["standard extended stay"] * 2 + ["Long stay"] * 2


def test_json_fields_tolerate_quoting_case_and_extras(spark):
    # Click values made up for this test, including deliberately truncated and non-object JSON.
    values = [
        '{"status":"302","bytes":12,"userid":5,"extra":1}',
        '{"status":404,"UserId":7}',
        '{"status":"abc","bytes":"1.5"}',
        '{"status":200',
        "[1,2]",
        None,
        '{"status":200}]',
        '{"status":200}] x',
        '{"status":200}, {"":"end"}',
        '{"status":200} {',
        "",
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(json_object(F.col("v")).alias("o"))
    out = df.select(
        integer(field(F.col("o"), "status"), "int").alias("status"),
        integer(field(F.col("o"), "bytes")).alias("bytes"),
        integer(field(F.col("o"), "userid")).alias("userid"),
        F.col("o").isNull().alias("broken"),
    ).collect()
    assert tuple(out[0]) == (302, 12, 5, False)
    assert tuple(out[1]) == (404, None, 7, False)
    assert tuple(out[2]) == (None, None, None, False)
    assert all(r.broken for r in out[3:])
