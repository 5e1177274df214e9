"""Projection, computed columns and filters written three ways give the same rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rillet.plans import batch
from rillet.plans.inputs import table

from .conftest import spark_rows


def test_project_as_objects_string_and_sql(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    orders = table(spark, tables_dir, "buyer_orders")
    as_objects = orders.select(F.col("order_number"), F.col("buyer"), F.col("order_time"))
    as_strings = orders.select("order_number", "buyer", "order_time")
    as_sql = spark.sql("SELECT order_number, buyer, order_time FROM {o}", o=orders)
    want = spark_rows(batch.project(spark, tables_dir))
    assert spark_rows(as_objects) == want == spark_rows(as_strings) == spark_rows(as_sql)
    assert batch.project(spark, tables_dir).schema["buyer"].dataType.simpleString() == \
        "struct<first_name:string,last_name:string>"


def test_filter_pushes_to_the_scan(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = batch.filter_compare(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(score), IsNotNull(user_id), LessThanOrEqual(score,10), " \
           "EqualTo(user_id,1000042)]" in plan


def test_computed_column_keeps_input_columns_first(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert batch.computed_column(spark, tables_dir).columns == ["user_id", "item_id", "score", "item_text"]


def test_scans_read_only_needed_columns(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lookup_plan = batch.decoded_value_counts(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<a:string>" in lookup_plan
    words_plan = batch.top_words(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(word)]" in words_plan
    topk_plan = batch.top_k_per_group(spark, tables_dir)._jdf.queryExecution().sparkPlan().toString()
    assert topk_plan.count("WindowGroupLimit") == 2
