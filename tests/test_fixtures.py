"""Small hand-built cases for counting and dictionary decoding."""

from __future__ import annotations

from rillet.operators import aggregates as agg
from rillet.operators import lookup as lk


def test_word_counts_keep_exact_text(spark):
    words = spark.createDataFrame([("birch",), ("birch bark",), ("birch",), ("a b",), ("a",), ("A",), (None,), (None,),
                                   ("",), (" a",)], "word STRING")
    got = {r.word: r["count"] for r in agg.count_by(words, "word").collect()}
    assert got == {"birch": 2, "birch bark": 1, "a b": 1, "a": 1, "A": 1, None: 2, "": 1, " a": 1}
    empty = spark.createDataFrame([], "word STRING")
    assert agg.count_by(empty, "word").count() == 0


def test_lookup_with_default(spark):
    lines = spark.createDataFrame([(1, "elm", "oak"), (2, "fox", None), (3, "007", "x"), (4, "elm", "ash"),
                                   (5, "", "blank")], "line_no BIGINT, key STRING, value STRING")
    values = spark.createDataFrame([("elm",), ("elm",), ("oak",), ("Elm",), (None,), ("fox",), ("007",), ("7",),
                                    ("",)], "a STRING")
    out = lk.lookup_default(values, "a", lk.resolve_latest(lines), "unknown").collect()
    assert sorted(((r.a, r.decoded) for r in out), key=str) == sorted(
        [("elm", "ash"), ("elm", "ash"), ("oak", "unknown"), ("Elm", "unknown"), (None, "unknown"),
         ("fox", None), ("007", "x"), ("7", "unknown"), ("", "blank")], key=str)


def test_conflicts_count_null_and_empty_as_values(spark):
    lines = spark.createDataFrame([(1, "k", "a"), (2, "k", "a"), (3, "n", None), (4, "n", ""), (5, "s", "x"),
                                   (6, "m", None), (7, "m", None)], "line_no BIGINT, key STRING, value STRING")
    got = {r.key: (r.n_lines, r.n_values) for r in lk.value_conflicts(lines).collect()}
    assert got == {"n": (2, 2)}


def test_list_agg_in_line_order(spark):
    lines = spark.createDataFrame([(3, "k", "c"), (1, "k", "a"), (2, "k", None), (4, "k", ""), (5, "k", "a"),
                                   (6, "z", None)], "line_no BIGINT, key STRING, value STRING")
    got = {r.key: r["values"] for r in agg.list_agg(lines, "key", "value", "line_no").collect()}
    assert got == {"k": "a,c,,a", "z": None}
