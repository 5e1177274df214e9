"""Grouped counts, ordered string aggregation and sketches.

All of these aggregate with a partial (map-side) step before the shuffle,
so a key that holds a large share of the rows costs one partial record per
map task, not one record per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_list(cols) -> list:
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def count_by(df: DataFrame, keys, name: str = "count") -> DataFrame:
    """Rows per distinct key value; NULL is a group of its own."""
    return df.groupBy(*_as_list(keys)).agg(F.count(F.lit(1)).alias(name))


def top_counts(df: DataFrame, key: str, n: int, name: str = "count", rank: str = "rank") -> DataFrame:
    """The ``n`` most frequent non-NULL values of ``key``, ranked 1..n.

    Ties on the count are broken by the value in ascending code-point order
    (Spark compares strings by their UTF-8 bytes, which orders code points).
    Only the ``n`` winners reach the final single-partition step.
    """
    counts = count_by(df.where(F.col(key).isNotNull()), key, name)
    best = counts.orderBy(F.col(name).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(name).desc(), F.col(key).asc())
    return best.select(F.row_number().over(w).cast("long").alias(rank), key, name)


def list_agg(df: DataFrame, keys, value: str, order: str, name: str = "values", sep: str = ",") -> DataFrame:
    """Join each group's non-NULL ``value`` texts with ``sep``, ordered by ``order``.

    Repeated values stay, an empty value contributes an empty item, and a
    group whose values are all NULL gets NULL.
    """
    agg = F.expr(f"listagg(`{value}`, '{_sql_text(sep)}') WITHIN GROUP (ORDER BY `{order}`)")
    return df.groupBy(*_as_list(keys)).agg(agg.alias(name))


def _sql_text(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def approx_distinct(df: DataFrame, col: str, name: str = "distinct", rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-NULL values (HyperLogLog++)."""
    return df.agg(F.approx_count_distinct(F.col(col), rsd).cast("long").alias(name))


def approx_distinct_by(df: DataFrame, keys, col: str, name: str = "distinct", lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL ``col`` values per group, one HLL sketch per group.

    The DataSketches HLL sketch keeps a short exact list for small groups and
    grows to ``2 ** lg_k`` registers only for large ones, so millions of
    small groups stay cheap while a huge group costs a fixed few KB
    (relative error about ``1.04 / sqrt(2 ** lg_k)``, 0.8% at the default).
    Sketches are merged after a partial step, so a hot key is no problem.
    """
    sketch = F.hll_sketch_agg(F.col(col), lg_k)
    return df.groupBy(*_as_list(keys)).agg(F.hll_sketch_estimate(sketch).cast("long").alias(name))


def frequent_items(df: DataFrame, col: str, support: float, name: str = "est_count",
                   max_items_tracked: int = 10_000, exact: bool = True) -> DataFrame:
    """Values occurring in at least ``support`` of the non-NULL rows, with their counts.

    Pass 1 runs a mergeable frequent-items sketch (``approx_top_k``), whose
    memory is bounded by ``max_items_tracked`` whatever the number of
    distinct values.  Its count error is at most about
    ``3.5 / max_items_tracked`` of the rows (0.035% by default), so every
    value at or above ``support`` has an estimate above
    ``support - max(error, 5% of support)``; those candidates (at most
    ``2 / support`` of them) are kept.

    With ``exact`` (the default) pass 2 counts only the candidates - a
    broadcast semi-join of at most ``2 / support`` values, then a grouped
    count over at most that many groups - and keeps the values whose exact
    count reaches ``support``.  Without it the sketch estimates are returned
    for the candidates.
    """
    k = max(1, int(2 / support))
    err = 3.5 / max_items_tracked
    cutoff = support - max(err, support * 0.05)
    values = df.where(F.col(col).isNotNull())
    summary = values.agg(
        F.expr(f"approx_top_k(`{col}`, {k}, {max_items_tracked})").alias("_top"),
        F.count(F.lit(1)).alias("_n"))
    exploded = summary.select(F.explode("_top").alias("_t"), "_n")
    candidates = (exploded.where(F.col("_t.count") >= F.lit(cutoff) * F.col("_n"))
                          .select(F.col("_t.item").alias(col), F.col("_t.count").cast("long").alias(name), "_n"))
    if not exact:
        return candidates.drop("_n")
    # At most k candidates (each value once), so the broadcast side has a fixed size
    # bound; the sketch runs once and its candidates feed both the count and the cut.
    counted = (values.join(F.broadcast(candidates.select(col, "_n")), col)
                     .groupBy(col, "_n").agg(F.count(F.lit(1)).alias("_exact")))
    share = F.lit(Decimal(repr(support))).cast("decimal(38,18)")
    return (counted.where(F.col("_exact") >= share * F.col("_n"))
                   .select(col, F.col("_exact").alias(name)))
