"""CSV and JSON-lines round trips, strict reads and named tables."""

from __future__ import annotations

import os
import uuid

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from rillet.sources import files, tables
from rillet.workspace import run_dir

from .conftest import spark_rows

# Text values that CSV writers and readers commonly mangle.
TRICKY = [None, "", " ", "  ", "a,b", 'q"x', '""', "\\N", "NULL", "null", "line\nbreak", "cr\rx",
          "crlf\r\nx", "tab\tx", "back\\slash", " lead", "trail ", "π ∑ 🙂", "'single'", ",", '"']


def fresh(spark) -> str:
    return f"{run_dir(spark, 'tests')}/{uuid.uuid4().hex}"


def test_two_column_round_trip_keeps_every_text(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(TRICKY)] + [(None, None)], "id INT, data STRING")
    path = fresh(spark)
    files.write_csv(df, path)
    back = files.read_csv(spark, "id INT, data STRING", path)
    assert spark_rows(back) == spark_rows(df)


def test_one_column_round_trip_with_marker(spark):
    df = spark.createDataFrame([(v,) for v in TRICKY] + [(None,), ("",)], "word STRING")
    marker = files.absent_marker(df, ["word"])
    assert marker not in TRICKY
    path = fresh(spark)
    files.write_csv(df, path, null_text=marker)
    back = files.read_csv(spark, "word STRING", path, null_text=marker)
    assert spark_rows(back) == spark_rows(df)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
                          st.one_of(st.none(), st.text(max_size=12))), max_size=12))
def test_csv_round_trip_property(spark, rows):
    rows = [(i, None if d is None else d.replace("\x00", "")) for i, d in rows]
    df = spark.createDataFrame(rows, "id INT, data STRING")
    path = fresh(spark)
    files.write_csv(df, path)
    assert spark_rows(files.read_csv(spark, "id INT, data STRING", path)) == spark_rows(df)


def test_strict_csv_rejects_bad_lines(spark):
    base = fresh(spark)
    os.makedirs(base)
    with open(os.path.join(base, "bad.csv"), "w") as fh:
        fh.write("1,2,3\n4,5\n")  # made-up line with a missing field
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED"):
        files.read_csv(spark, "user_id BIGINT, item_id BIGINT, score BIGINT", base).collect()
    with open(os.path.join(base, "bad.csv"), "w") as fh:
        fh.write("1,2,x\n")  # made-up non-integer field
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED"):
        files.read_csv(spark, "user_id BIGINT, item_id BIGINT, score BIGINT", base).collect()


@pytest.mark.parametrize(("kind", "bad"), [
    ("csv", "1,2\n3\n"), ("csv", "1,2\n3,4,5\n"), ("csv", "1,2\nx,4\n"),
    ("json", '{"a": 1, "b": 2}\n{"a": "x", "b": 4}\n'), ("json", '{"a": 1, "b": 2}\n{"a": 3\n')])
def test_strict_reads_fail_whichever_columns_are_used(spark, tmp_path, kind, bad):
    path = tmp_path / "rows.txt"
    path.write_text(bad)
    read = files.read_csv if kind == "csv" else files.read_json_lines
    for use in (lambda df: df.count(), lambda df: df.select("b").collect()):
        with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED"):
            use(read(spark, "a INT, b INT", str(path)))
    assert read(spark, "a INT, b INT", str(path), strict=False).count() == 2


def test_strict_reads_keep_every_row(spark, tmp_path):
    path = tmp_path / "rows.json"
    path.write_text('{"m": {"k": 1}, "t": "2026-03-02 00:00:00", "l": [1]}\n{}\n')
    rows = files.read_json_lines(spark, "m MAP<STRING, INT>, t TIMESTAMP, l ARRAY<INT>, `a.b` STRING", str(path))
    assert rows.count() == 2 and rows.where("m['k'] = 1").count() == 1


def test_json_lines_round_trip(spark):
    df = spark.createDataFrame([(1, '{"item_id":1,"tag":"a"}'), (2, None), (3, '{bad'), (4, 'x\n"y"')],
                               "id BIGINT, contentstr STRING")
    path = fresh(spark)
    files.write_json_lines(df, path)
    assert spark_rows(files.read_json_lines(spark, "id BIGINT, contentstr STRING", path)) == spark_rows(df)


def test_declare_create_like_and_insert_by_position(spark):
    src = spark.createDataFrame([(1, "x")], "n BIGINT, s STRING")
    name = f"like_{uuid.uuid4().hex[:8]}"
    tables.create_like(spark, name, src, "parquet", fresh(spark))
    assert spark.table(name).schema == src.schema
    renamed = src.toDF("other", "names")
    tables.insert_by_position(renamed, name)
    assert [tuple(r) for r in spark.table(name).collect()] == [(1, "x")]
    sink = f"sink_{uuid.uuid4().hex[:8]}"
    tables.declare_table(spark, sink, "label STRING, total BIGINT", "parquet", fresh(spark))
    tables.insert_by_position(spark.createDataFrame([("a", 3)], "x STRING, y BIGINT"), sink)
    assert spark.table(sink).columns == ["label", "total"]
    with pytest.raises(AnalysisException):
        tables.insert_by_position(spark.createDataFrame([("a",)], "x STRING"), sink)


def test_carriage_return_in_the_first_row_round_trips(spark):
    df = spark.createDataFrame([(1, "cr\rx"), (2, "y")], "id INT, data STRING").coalesce(1)
    path = fresh(spark)
    files.write_csv(df, path)
    assert spark_rows(files.read_csv(spark, "id INT, data STRING", path)) == spark_rows(df)


def test_number_files_are_split(spark):
    path = fresh(spark)
    files.write_csv(spark.range(40_000).selectExpr("id AS a", "id * 2 AS b").coalesce(1), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        back = files.read_csv(spark, "a BIGINT, b BIGINT", path)
        assert back.rdd.getNumPartitions() > 1
        assert tuple(back.selectExpr("sum(a)", "sum(b)").first()) == (799980000, 1599960000)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
