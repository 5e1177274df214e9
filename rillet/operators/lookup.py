"""Dictionary tables: resolve line-ordered entries, report conflicts, decode values.

A dictionary arrives as lines ``(order, key, value)``; a key may occur on
several lines and the latest line wins, even when its value is NULL.
Decoding is a left equi-join on the exact key text, so every input row
yields exactly one output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_latest(lines: DataFrame, key: str = "key", value: str = "value", order: str = "line_no") -> DataFrame:
    """One row per distinct key carrying the value and order of its latest line.

    Equivalent to applying the lines as upserts in ``order`` (which must not
    tie within a key).  ``max_by`` keeps the value of the latest line, NULL
    included, in a fixed-size hash-aggregate buffer with a partial step, so a
    key repeated on many lines never gathers its lines in one place.
    """
    return lines.groupBy(key).agg(
        F.max_by(F.col(value), F.col(order)).alias(value), F.max(F.col(order)).alias(order))


def value_conflicts(lines: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Keys whose lines disagree: NULL and the empty text each count as a value."""
    n_values = (F.count_distinct(F.col(value))
                + F.max(F.col(value).isNull().cast("long")))
    return (lines.groupBy(key)
                 .agg(F.count(F.lit(1)).alias("n_lines"), n_values.cast("long").alias("n_values"))
                 .where(F.col("n_values") >= 2))


def lookup_default(df: DataFrame, col: str, dictionary: DataFrame, default: str = "unknown",
                   key: str = "key", value: str = "value", out: str = "decoded") -> DataFrame:
    """Add ``out``: the dictionary value of ``col``, or ``default`` when no key matches.

    ``dictionary`` must hold one row per key (see ``resolve_latest``).  A
    matched key with a NULL value decodes to NULL; a NULL input never
    matches and decodes to the default.  The row count is preserved.  Spark picks
    the join by the dictionary's measured size.
    """
    side = dictionary.select(F.col(key).alias("_dict_key"), F.col(value).alias("_dict_value"),
                             F.lit(True).alias("_dict_hit"))
    joined = df.join(side, df[col] == side["_dict_key"], "left")
    decoded = F.when(F.col("_dict_hit"), F.col("_dict_value")).otherwise(F.lit(default))
    return joined.select(*[df[c] for c in df.columns], decoded.alias(out))
