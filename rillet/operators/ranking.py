"""Row numbering and top-k selection within groups.

``rank_within`` numbers every row of a group.  A plain window sends all rows
of a key to one task, so a key that holds more than 1/SLICES of all rows is
sliced: cut points taken from such keys' scores and first tie-break column give
each of its rows a slice from its own values, found by binary search, and
slices follow the ranking order.  Rows are numbered inside their slice, and
the rows in earlier slices are added.  A cut point is a slice of its own, which
the tie-break column divides further, so many equal scores do not pile up
either.  There are fewer than SLICES such keys, whatever the size of the table.

``top_k`` and ``top_k_list`` keep at most k rows per key.  Spark plans a
``row_number() <= k`` filter as a ``WindowGroupLimit`` on both sides of the
shuffle, so every map task forwards at most k rows per key and skew in the
input never reaches a reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slices per ranking column; a key with a share of 1/n of all rows is cut about SLICES/n times.
SLICES = 128


def _as_list(cols) -> list:
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_order(score: str, tie_break: Sequence[str] = ()) -> list[Column]:
    """Descending score with NULLs last, then ascending tie-break columns, NULLs last."""
    return [F.col(score).desc_nulls_last()] + [F.col(t).asc_nulls_last() for t in tie_break]


def _slice(column: str, cuts: list) -> Column:
    """Position of a value among the sorted cut points: odd at a cut point, even between two."""
    if not cuts:
        return F.lit(0)
    points, steps = F.array(*map(F.lit, cuts)), [SLICES >> n for n in range(1, SLICES.bit_length())]
    reached = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(points, at + step - 1) <= F.col(column), at + step).otherwise(at))
    return 2 * reached - F.coalesce(F.array_contains(points, F.col(column)).cast("int"), F.lit(0))


def rank_within(df: DataFrame, keys, score: str, tie_break: Sequence[str] = (), name: str = "row_num") -> DataFrame:
    """Number each group's rows 1, 2, 3... by ``score_order(score, tie_break)``; every input row is kept.

    ``name`` is a 64-bit integer.  NULL keys form one group.  ``score`` and the
    first tie-break column must be numbers, dates or times.
    """
    keys, order = _as_list(keys), score_order(score, tie_break)
    keyed = df.select(*df.columns, F.struct(*keys).alias("_key"))  # a struct makes NULL keys equal
    large = keyed.groupBy("_key").agg((F.count(F.lit(1)) * SLICES > df.count()).alias("_large")).where("_large")
    marked = keyed.join(F.broadcast(large), "_key", "left")
    shares = [i / SLICES for i in range(1, SLICES)]
    found = marked.where("_large").agg(*(F.percentile_approx(c, shares) for c in [score, *tie_break[:1]])).first()
    cuts = [sorted(set(values or ())) for values in found]
    # Slices in ranking order: high scores first and NULLs last, then ties from low to high.
    place = [F.when(F.col(score).isNull(), 1).otherwise(-_slice(score, cuts[0]))]
    if tie_break:
        tie = F.when(F.col(tie_break[0]).isNull(), 2 * SLICES).otherwise(_slice(tie_break[0], cuts[1]))
        alone = F.col(score).isin(cuts[0]) | F.col(score).isNull()
        place.append(F.when(alone, tie).otherwise(0))
    sliced = marked.withColumn("_slice", F.when(F.col("_large"), F.struct(*place)))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (sliced.where("_large").groupBy("_key", "_slice").agg(F.count(F.lit(1)).alias("_rows"))
                    .select("_key", "_slice", F.sum("_rows").over(earlier).alias("_before")))
    inside = F.row_number().over(Window.partitionBy("_key", "_slice").orderBy(*order))
    return (sliced.withColumn("_inside", inside).join(before, ["_key", "_slice"], "left")
                  .select(*df.columns, (F.coalesce("_before", F.lit(0)) + F.col("_inside")).cast("long").alias(name)))


def top_k(df: DataFrame, keys, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """Keep at most ``k`` rows per group, numbered 1..k in ``order``; ties never add rows."""
    keys = _as_list(keys)
    order = [_col(o) for o in _as_list(order)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w))
              .where(F.col(name) <= F.lit(k))
              .withColumn(name, F.col(name).cast("long")))


def top_k_list(df: DataFrame, keys, item: str, order: Sequence[Column], k: int,
               name: str = "top_items", sep: str = ",") -> DataFrame:
    """One row per group: the decimal text of its top-k items joined by ``sep`` in rank order.

    A NULL item keeps its rank but is not listed; a group with nothing to
    list gets NULL.
    """
    keys = _as_list(keys)
    ranked = top_k(df.select(*keys, item, *[c for c in df.columns if c not in keys and c != item]),
                   keys, order, k, "_rank")
    ranked = ranked.withColumn("_item_text", F.col(item).cast("string"))
    quoted = sep.replace("\\", "\\\\").replace("'", "\\'")
    agg = F.expr(f"listagg(_item_text, '{quoted}') WITHIN GROUP (ORDER BY _rank)")
    return ranked.groupBy(*keys).agg(agg.alias(name))
