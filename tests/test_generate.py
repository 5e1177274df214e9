"""Synthetic tables and streams: declared types, whole milliseconds, partition independence."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from rillet.sources import generate as gen
from rillet.sources import tables
from rillet.streaming import sinks
from rillet.workspace import run_dir

ORDERS = ("order_number BIGINT, price DECIMAL(32,2), "
          "buyer STRUCT<first_name: STRING, last_name: STRING>, order_time TIMESTAMP_NTZ")


def test_nested_table_has_declared_schema_and_rows(spark):
    df = gen.generate(spark, ORDERS, 10, seed=42, sequences={"order_number": 1})
    assert df.schema.simpleString() == ("struct<order_number:bigint,price:decimal(32,2),"
                                        "buyer:struct<first_name:string,last_name:string>,"
                                        "order_time:timestamp_ntz>")
    rows = df.collect()
    assert len(rows) == 10
    assert [r.order_number for r in rows] == list(range(1, 11))
    assert all(r.order_time.microsecond % 1000 == 0 for r in rows)


def test_same_rows_for_any_partitioning(spark):
    one = gen.generate(spark, "id INT, data STRING", 1000, seed=7, partitions=1).collect()
    many = gen.generate(spark, "id INT, data STRING", 1000, seed=7, partitions=13).collect()
    assert sorted(one) == sorted(many)
    other_seed = gen.generate(spark, "id INT, data STRING", 1000, seed=8).collect()
    assert sorted(one) != sorted(other_seed)


def test_stream_batches_equal_table(spark):
    base = f"{run_dir(spark, 'tests_generate')}/{uuid.uuid4().hex}"
    stream = gen.generate_stream(spark, "a INT, b INT", rows_per_batch=100, seed=42)
    handle = sinks.fan_out([(sinks.BatchFolder(f"{base}/out"), lambda b: b)])
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{base}/cp").trigger(
        availableNow=True).start()
    query.awaitTermination()
    got = sinks.BatchFolder(f"{base}/out").read(spark, "a INT, b INT").select("a", "b").collect()
    want = gen.generate(spark, "a INT, b INT", len(got), seed=42).collect()
    assert len(got) >= 100 and sorted(got) == sorted(want)


def test_copied_table_keeps_only_columns(spark):
    src = gen.generate(spark, ORDERS, 10)
    name = f"print_orders_{uuid.uuid4().hex[:8]}"
    tables.create_like(spark, name, src, "json", f"{run_dir(spark, 'tests_generate')}/{name}")
    tables.insert_by_position(src, name)
    assert spark.table(name).schema.simpleString() == src.schema.simpleString()
    assert sorted(spark.table(name).collect()) == sorted(src.collect())
    assert F is not None
