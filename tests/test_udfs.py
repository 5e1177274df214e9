"""Users' functions: exact vectorised sums, SQL registration, side-file decoding."""

from __future__ import annotations

import os
import uuid
import zipfile

from rillet.functions import udfs
from rillet.functions.scalars import add_widened
from rillet.plans import udf_jobs
from rillet.workspace import run_dir

EDGE_PAIRS = [(1, 2, 3), (2147483647, 1, 2147483648), (-2147483648, -1, -2147483649)]


def test_vectorized_sum_never_wraps_with_or_without_nulls(spark):
    add = udfs.vectorized(udf_jobs.add, "long")
    no_nulls = spark.createDataFrame([(a, b) for a, b, _ in EDGE_PAIRS], "a INT, b INT").coalesce(1)
    assert [r.c for r in no_nulls.select(add("a", "b").alias("c")).collect()] == [c for _, _, c in EDGE_PAIRS]
    with_null = spark.createDataFrame([(a, b) for a, b, _ in EDGE_PAIRS] + [(None, 1)], "a INT, b INT")
    got = [r.c for r in with_null.coalesce(1).select(add("a", "b").alias("c")).collect()]
    assert got == [c for _, _, c in EDGE_PAIRS] + [None]


def test_builtin_sum_matches(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in EDGE_PAIRS] + [(None, 1)], "a INT, b INT")
    assert [r.c for r in df.select(add_widened("a", "b").alias("c")).collect()] == [3, 2147483648, -2147483649,
                                                                                   None]


def test_sql_name_is_case_insensitive(spark):
    udfs.register(spark, "add", udfs.vectorized(udf_jobs.add, "long"))
    pairs = spark.createDataFrame([(2147483647, 1)], "a INT, b INT")
    for spelled in ("add", "ADD", "Add"):
        assert spark.sql(f"SELECT {spelled}(a, b) AS c FROM {{p}}", p=pairs).first().c == 2147483648


def test_scalar_function_errors_are_captured(spark):
    parse = udfs.scalar(udf_jobs.parse_payload, "map<string,string>")
    df = spark.createDataFrame([('{"item_id":null,"tag":"a"}',), ("[]",), (None,)], "s STRING")
    out = df.select(parse("s").alias("r")).collect()
    assert out[0].r.value == {"item_id": "None", "tag": "a"} and out[0].r.error is None
    assert out[1].r.value is None and "not an object" in out[1].r.error
    assert out[2].r.error is not None


def test_side_file_decoder_from_another_working_directory(spark, tmp_path_factory):
    folder = run_dir(spark, "tests_side_file")
    os.makedirs(folder)
    dictionary = os.path.join(folder, "dictionary.csv")
    with open(dictionary, "w", newline="") as fh:
        fh.write('elm,oak\nfox,\n007,x\n"",e\nelm,ash\nempty,""\n')
    archive = os.path.join(folder, f"dict_{uuid.uuid4().hex[:6]}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        zf.write(dictionary, "dictionary.csv")
    values = spark.createDataFrame([("elm",), ("Elm",), (None,), ("fox",), ("007",), ("7",), ("",), ("empty",)],
                                   "a STRING")
    before = os.getcwd()
    os.chdir(str(tmp_path_factory.mktemp("elsewhere")))
    try:
        out = udf_jobs.decode_with_side_file(spark, values, "a", archive, "dictionary.csv").collect()
    finally:
        os.chdir(before)
    assert [r.decoded for r in out] == ["ash", "unknown", "unknown", None, "x", "unknown", "e", ""]


def test_archives_with_one_name_keep_their_own_dictionaries(spark):
    values = spark.createDataFrame([("elm",)], "a STRING")
    found = []
    for value in ("oak", "ash"):
        folder = run_dir(spark, "tests_side_file")
        os.makedirs(folder)
        with zipfile.ZipFile(os.path.join(folder, "same.zip"), "w") as zf:
            zf.writestr("dictionary.csv", f"elm,{value}\n")
        out = udf_jobs.decode_with_side_file(spark, values, "a", os.path.join(folder, "same.zip"), "dictionary.csv")
        found.append(out.first().decoded)
    assert found == ["oak", "ash"]
