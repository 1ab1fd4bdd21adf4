"""Booking deliveries: what is published and counted before and after a stop."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from staylens.plans.bookings import BOOKING_COLUMNS, BOOKING_SCHEMA
from staylens.sources.files import write_avro
from staylens.streaming.deliveries import category_running_counts, delivery_report, ingest

# Made up: (delivery, id, hotel, check-in, check-out). The end of a delivery comes again in the next, and 5 and 9 repeat what is known.
DELIVERED = [
    (1, 10, 7, "2025-06-01", "2025-06-03"), (1, 11, 8, "2025-06-01", "2025-06-03"), (1, 11, 8, "2025-06-01", "2025-06-03"),
    (3, 11, 8, "2025-06-01", "2025-06-03"), (3, 12, None, "n/a", None),
    (5, 12, None, "n/a", None),
    (8, 13, 7, "2025-06-01", "2025-06-30"), (8, 14, 9, "2025-06-01", "2025-06-02"), (8, 10, 7, "2025-06-01", "2025-06-03"),
    (9, 13, 7, "2025-06-01", "2025-06-30"),
]


def deliver(spark, folder, numbers):
    rows = spark.createDataFrame([row for row in DELIVERED if row[0] in numbers], "delivery long, id long, hotel_id long, srch_ci string, srch_co string")
    others = {field.name: F.lit("2025-05-05 05:05:05" if field.name == "date_time" else 1).cast(field.dataType) for field in BOOKING_SCHEMA if field.name not in rows.columns}
    write_avro(rows.withColumns(others).select(*BOOKING_COLUMNS, "delivery").repartition("delivery"), folder, "append", BOOKING_SCHEMA, ["delivery"])


def test_ingest_across_a_stop(spark, scratch):
    for numbers in ([1, 3], [5, 8], [], [9]):
        if numbers:
            deliver(spark, f"{scratch}/in", numbers)
        ingest(spark, f"{scratch}/in", f"{scratch}/work", max_files_per_trigger=1)
    report = sorted(tuple(row) for row in delivery_report(spark, f"{scratch}/work").collect())
    assert report == [(1, 3, 2, 1), (3, 2, 1, 1), (5, 1, 0, 1), (8, 3, 2, 1), (9, 1, 0, 1)]
    topic = spark.read.parquet(f"{scratch}/work/topic").collect()
    assert len(topic) == len(DELIVERED) and {row["partition"] for row in topic} <= {0, 1, 2}
    assert len({(row["key"], row["partition"]) for row in topic}) == len({row["key"] for row in topic}) == 5
    for row in topic:
        value = json.loads(row["value"])
        assert [*value] == BOOKING_COLUMNS and value["date_time"] == "0000-00-00 00:00:00" and json.loads(row["key"]) == {"id": value["id"]}


def test_running_counts_across_a_stop(spark, scratch):
    for numbers in ([1, 3, 5], [8, 9]):
        deliver(spark, f"{scratch}/in", numbers)
        counts = category_running_counts(spark, f"{scratch}/in", f"{scratch}/work")
    short = [(1, 3, 2), (3, 4, 2), (5, 4, 2), (8, 6, 3), (9, 6, 3)]
    expected = [(d, "Short stay", t, n) for d, t, n in short] + [(d, "Erroneus data", 0, 0) for d in (3, 5, 8, 9)] + [(8, "Long stay", 1, 1), (9, "Long stay", 2, 1)]
    assert sorted(tuple(row) for row in counts.collect()) == sorted(expected)


def test_avro_files_declare_required_fields(spark, scratch):
    deliver(spark, f"{scratch}/in", [5])
    head = b"".join(row["content"] for row in spark.read.format("binaryFile").option("pathGlobFilter", "*.avro").option("recursiveFileLookup", True).load(f"{scratch}/in").collect())
    assert b'{"name":"id","type":"long"}' in head and b'{"name":"hotel_id","type":["long","null"]}' in head
