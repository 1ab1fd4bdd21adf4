"""Sources and sinks: declared CSV, folder trees, Avro files and streams, named tables, catalog views."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from staylens.operators.records import mask_fields, normalize_names, to_topic_records, with_surrogate_id
from staylens.plans.bookings import BOOKING_SCHEMA
from staylens.sources.catalog import create_schema, drop_views, register_views
from staylens.sources.files import VERSIONS, read_avro, read_replaced, replace_path, save_table, write_avro, write_parquet
from staylens.sources.tables import read_table
from staylens.streaming.sinks import run_append
from staylens.streaming.sources import avro_stream, from_kafka_layout
from staylens.workspace import run_dir


def test_parquet_sink_fails_when_target_exists(spark, scratch):
    df = spark.range(3)
    write_parquet(df, f"{scratch}/out")
    with pytest.raises(Exception):
        write_parquet(df, f"{scratch}/out")


def test_avro_round_trip_and_stream(spark, sf001, scratch):
    bookings = read_table(spark, sf001, "bookings")
    write_avro(bookings, f"{scratch}/avro")
    back = read_avro(spark, f"{scratch}/avro", BOOKING_SCHEMA)
    assert back.exceptAll(bookings).count() == 0 and bookings.exceptAll(back).count() == 0
    out = run_append(avro_stream(spark, f"{scratch}/avro", BOOKING_SCHEMA), f"{scratch}/streamed", f"{scratch}/ck")
    assert spark.read.parquet(out).count() == bookings.count()


def test_named_table_and_path_replace(spark, scratch):
    t = save_table(spark.range(5), "staylens_test_table", f"{scratch}/t")
    assert t.count() == 5
    work = run_dir(spark, "replace_test")
    first = replace_path(spark.range(3), f"{work}/p")
    assert first.count() == 3
    assert replace_path(spark.range(7), f"{work}/p").count() == 7


def test_catalog_views_stack_and_drop(spark):
    create_schema(spark, "staylens_marts")
    names = register_views({"v_nums": spark.range(10)})
    spark.sql("CREATE OR REPLACE TEMP VIEW v_even AS SELECT id FROM v_nums WHERE id % 2 = 0")
    assert spark.sql("SELECT count(*) AS n FROM v_even").first().n == 5
    drop_views(spark, [*names, "v_even"])
    assert not spark.catalog.tableExists("v_even")


def test_record_helpers(spark):
    # Booking rows made up for this test.
    df = spark.createDataFrame([(1, "2025-01-01 10:00:00"), (2, None)], "id bigint, date_time string")
    masked = mask_fields(df, {"date_time": "0000-00-00 00:00:00"})
    assert [(f.name, f.dataType) for f in masked.schema.fields] == [(f.name, f.dataType) for f in df.schema.fields]
    assert {r.date_time for r in masked.collect()} == {"0000-00-00 00:00:00"}
    assert mask_fields(masked, {"date_time": "0000-00-00 00:00:00"}).collect() == masked.collect()
    rec = to_topic_records(df, ["id"]).orderBy("key").first()
    assert rec.key == '{"id":1}' and '"date_time":"2025-01-01 10:00:00"' in rec.value
    assert to_topic_records(df, ["id"]).where(F.col("value").contains('"date_time":null')).count() == 1
    renamed = normalize_names(spark.createDataFrame([(1.0, 2.0)], "`fixed acidity` double, pH double"))
    assert renamed.columns == ["fixed_acidity", "ph"]
    with pytest.raises(ValueError):
        normalize_names(spark.createDataFrame([(1.0, 2.0)], "`a b` double, a_b double"))
    ids = with_surrogate_id(spark.range(100).repartition(4)).select("row_id").distinct().count()
    assert ids == 100


def test_replace_path_refuses_foreign_data(spark, scratch):
    spark.range(2).write.parquet(f"{scratch}/foreign")
    with pytest.raises(ValueError):
        replace_path(spark.range(3), f"{scratch}/foreign")
    assert spark.read.parquet(f"{scratch}/foreign").count() == 2


def test_replace_path_switches_between_complete_versions(spark, scratch):
    path = f"{scratch}/kept"
    old = replace_path(spark.range(3), path)
    program = f"""
import sys
from staylens.sources.files import read_replaced, replace_path
from staylens.workspace import build_session
spark = build_session("local[1]")
replace_path(read_replaced(spark, sys.argv[1]).selectExpr("id + 10 AS id"), sys.argv[1])
"""
    subprocess.run([sys.executable, "-c", program, path], check=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert sorted(row["id"] for row in read_replaced(spark, path).collect()) == [10, 11, 12]
    assert old.count() == 3
    # A version whose write was cut off is passed over.
    spark.range(99).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/{VERSIONS}/99990101")
    assert read_replaced(spark, path).count() == 3


def test_kafka_layout_feeds_the_click_decoder(spark):
    from staylens.plans.clicks import decode_clicks

    # made-up records in the column layout of Spark's Kafka source (binary key and value)
    rows = [
        (b"10.0.0.1", b'{"ip": "10.0.0.1", "userid": 7, "status": "404", "bytes": 12}', "clicks", 0, 5, dt.datetime(2026, 3, 2, 0, 0, 1)),
        (b"10.0.0.2", None, "clicks", 1, 6, dt.datetime(2026, 3, 2, 0, 0, 2)),
    ]
    raw = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    records = from_kafka_layout(raw)
    assert records.columns == ["key", "value", "partition", "offset", "rowtime"]
    decoded = decode_clicks(records).collect()
    assert [(r.partition, r.offset, r.userid, r.status, r.bytes) for r in decoded] == [(0, 5, 7, 404, 12)]
