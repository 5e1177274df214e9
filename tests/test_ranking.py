"""Ranking and top-k: skew-split numbering, fixture cases and physical plans."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rillet.operators import lookup as lk
from rillet.operators import ranking as rk
from rillet.plans import batch
from rillet.plans.inputs import table

from .conftest import assert_same_rows, spark_rows

# Scored rows: user_id, item_id, score (score order differs from id and input order,
# ties across the cut, NULL scores and items, repeats).
SCORED = [
    (1, 71, 12), (1, 15, 40), (1, 33, 25), (1, 8, 40),
    (2, 62, -5), (2, 61, 0), (2, 60, 17), (2, 59, 3),
    (3, 20, 100), (3, 5, 9), (3, 30, 10), (3, 40, 1),
    (4, 4, 5), (4, 2, 5), (4, 3, 5), (4, 1, 5),
    (5, 1, None), (5, 2, -1),
    (6, None, 9), (6, 7, 8), (6, 7, 7), (6, 8, 6),
    (7, None, 1),
    (None, 9, 1), (None, 8, 1),
]
EXPECTED_LISTS = {1: "8,15,33", 2: "60,59,61", 3: "20,30,5", 4: "1,2,3", 5: "2,1", 6: "7,7",
                  7: None, None: "8,9"}


def scored(spark):
    return spark.createDataFrame(SCORED, "user_id BIGINT, item_id BIGINT, score BIGINT")


def test_top_k_list_fixture(spark):
    out = rk.top_k_list(scored(spark), "user_id", "item_id", rk.score_order("score", ["item_id"]), 3,
                        "last_3_views")
    assert {r["user_id"]: r["last_3_views"] for r in out.collect()} == EXPECTED_LISTS


def test_top_k_never_adds_rows_on_ties(spark):
    out = rk.top_k(scored(spark), "user_id", rk.score_order("score", ["item_id"]), 3, "rank")
    per_user = {r["user_id"]: r["n"] for r in out.groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    assert per_user == {1: 3, 2: 3, 3: 3, 4: 3, 5: 2, 6: 3, 7: 1, None: 2}


def plain_numbers(df, keys):
    """The ranking as one window per key, to compare with."""
    window = Window.partitionBy(*keys).orderBy(*rk.score_order("score", ["item_id"]))
    return df.withColumn("row_num", F.row_number().over(window).cast("long"))


def test_numbers_equal_the_plain_window(spark):
    ub = table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "user_behavior")
    assert_same_rows(spark_rows(rk.rank_within(ub, "user_id", "score", ["item_id"])),
                     spark_rows(plain_numbers(ub, ["user_id"])))


def test_numbers_have_no_gaps_for_a_key_with_half_of_all_rows(spark, tmp_path):
    rows = spark.range(3_000_000).select(
        F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 5000 + 2).alias("user_id"),
        F.xxhash64("id").alias("item_id"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)).alias("score"),
        F.sha1(F.col("id").cast("string")).alias("note"))
    rk.rank_within(rows.repartition(12), "user_id", "score", ["item_id"]).write.parquet(str(tmp_path / "ranked"))
    found = spark.read.parquet(str(tmp_path / "ranked")).where("user_id = 1")
    assert found.agg(F.count("*"), F.count_distinct("row_num"), F.max("row_num")).first() == (1_500_000,) * 3
    steps = Window.partitionBy("user_id", F.expr("row_num div 100000")).orderBy("row_num")
    assert found.withColumn("before", F.lag("score").over(steps)).where("score > before").isEmpty()


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plan_limits_before_the_shuffle(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    df = batch.top3_item_lists(spark, tables_dir)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert text.count("WindowGroupLimit") == 2
    executed = df._jdf.queryExecution().executedPlan().toString()
    assert executed.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,score:bigint>" in executed


def test_lookup_keeps_every_row(spark):
    values = spark.createDataFrame([("a",), ("b",), (None,)], "a STRING")
    dictionary = spark.createDataFrame([("a", "x"), ("b", None)], "key STRING, value STRING")
    out = lk.lookup_default(values, "a", dictionary, "unknown")
    assert sorted(out.collect(), key=str) == sorted([("a", "x"), ("b", None), (None, "unknown")], key=str)


def test_resolve_latest_lets_null_override(spark):
    lines = spark.createDataFrame([(1, "elm", "oak"), (2, "elm", "ash"), (3, "fox", "red"), (4, "fox", None),
                                   (5, "", "e"), (6, "007", "x")], "line_no BIGINT, key STRING, value STRING")
    got = {r["key"]: (r["value"], r["line_no"]) for r in lk.resolve_latest(lines).collect()}
    assert got == {"elm": ("ash", 2), "fox": (None, 4), "": ("e", 5), "007": ("x", 6)}


def test_results_do_not_depend_on_partitioning(spark):
    base = scored(spark)
    order = rk.score_order("score", ["item_id"])
    want = spark_rows(rk.top_k_list(base, "user_id", "item_id", order, 3, "l"))
    for n in (1, 3, 7):
        shuffled = base.repartition(n)
        assert spark_rows(rk.top_k_list(shuffled, "user_id", "item_id", order, 3, "l")) == want
        assert spark_rows(rk.rank_within(shuffled, "user_id", "score", ["item_id"])) == spark_rows(
            plain_numbers(base, ["user_id"]))


def test_numbers_with_two_key_columns(spark):
    rows = [(1, None, i % 9, i % 4) for i in range(240)] + [(2, 5, i, i % 2) for i in range(30)]
    df = spark.createDataFrame(rows, "a BIGINT, b BIGINT, item_id BIGINT, score BIGINT").repartition(4)
    assert_same_rows(spark_rows(rk.rank_within(df, ["a", "b"], "score", ["item_id"])),
                     spark_rows(plain_numbers(df, ["a", "b"])))


def _brute_force_numbers(rows):
    """Row numbers per user by sorting in Python: score desc NULLs last, item asc NULLs last."""
    from collections import Counter, defaultdict

    groups = defaultdict(list)
    for u, i, s in rows:
        groups[u].append((u, i, s))

    def key(r):
        _u, i, s = r
        return (s is None, -(s or 0), i is None, i or 0)

    out = Counter()
    for members in groups.values():
        for n, r in enumerate(sorted(members, key=key), start=1):
            out[r + (n,)] += 1
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from([None, 1, 2, 3]), st.one_of(st.none(), st.integers(0, 4)),
                          st.one_of(st.none(), st.integers(-2, 2))), max_size=60))
def test_rank_within_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, score BIGINT").repartition(3)
    got = spark_rows(rk.rank_within(df, "user_id", "score", ["item_id"]))
    assert got == _brute_force_numbers(rows)
