"""Looking back in time within a key, for keys of any size.

A window per key would send all rows of a busy key to one task.  Here time is
cut into blocks.  What lies in a row's own block is found by windows over key
and block; earlier blocks count as a whole, by one summary row per block.

Times are whole microseconds (``micros``), so blocks do not depend on the
session's time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 24 * 60 * 60 * 1_000_000


def micros(time: str) -> Column:
    """Microseconds since 1970 of a timestamp without a zone."""
    t = F.col(time)
    days = F.date_diff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    inside = (F.hour(t) * 60 + F.minute(t)).cast("long") * 60_000_000
    return days * DAY + inside + (F.expr(f"extract(SECOND FROM `{time}`)") * 1_000_000).cast("long")


def _block(at: Column, size: int) -> Column:
    """The number of the block of ``size`` microseconds that holds a time."""
    return ((at - F.pmod(at, F.lit(size))) / size).cast("long")


def trailing_sums(rows: DataFrame, key: str, at: str, amounts: Sequence[str], span: int, blocks: int = 168) -> DataFrame:
    """Per key and moment, the sums of ``amounts`` over the ``span`` microseconds up to it, both ends included.

    ``span`` must be a multiple of ``blocks``.  A span covers the row's own block up to the
    row, ``blocks`` - 1 whole blocks, and the end of the block before those.
    """
    size = span // blocks
    moments = rows.groupBy(key, at).agg(*(F.sum(a).alias(a) for a in amounts)).withColumn("_block", _block(F.col(at), size))
    kinds = dict(moments.dtypes)

    def summed(df: DataFrame, window) -> DataFrame:
        return df.select(key, at, *(F.sum(a).over(window).cast(kinds[a]).alias(a) for a in amounts))

    inside = Window.partitionBy(key, "_block")
    own = summed(moments, inside.orderBy(at).rangeBetween(Window.unboundedPreceding, 0))
    whole = Window.partitionBy(key).orderBy("_block").rangeBetween(1 - blocks, -1)
    totals = moments.groupBy(key, "_block").agg(*(F.sum(a).alias(a) for a in amounts)).select(
        key, "_block", *(F.sum(a).over(whole).cast(kinds[a]).alias(a) for a in amounts))
    between = moments.select(key, at, "_block").join(totals, [key, "_block"]).select(key, at, *amounts)
    asked = moments.select(key, (F.col(at) - span).alias("_from"), (F.col("_block") - blocks).alias("_block"),
                           F.col(at).alias(at), *(F.lit(None).cast(kinds[a]).alias(a) for a in amounts))
    given = moments.select(key, F.col(at).alias("_from"), "_block", F.lit(None).cast("long").alias(at), *amounts)
    start = summed(asked.unionByName(given),
                   inside.orderBy(F.desc("_from")).rangeBetween(Window.unboundedPreceding, 0)).where(F.col(at).isNotNull())
    return own.unionByName(between).unionByName(start).groupBy(key, at).agg(
        *(F.sum(a).cast(kinds[a]).alias(a) for a in amounts))


def with_last_before(rows: DataFrame, key: str, at: str, event: str, span: int, blocks: int = 24) -> DataFrame:
    """Replace ``event`` in every row by the key's latest one up to the row's time and at most ``span`` microseconds old.

    ``event`` is a struct whose first field is the time ``at`` and whose further
    fields decide between equal times; it is NULL in rows that only ask.
    """
    size = span // blocks
    placed = rows.withColumn("_block", _block(F.col(at), size))
    near = Window.partitionBy(key, "_block").orderBy(at).rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_block").rangeBetween(-blocks, -1)
    summary = placed.groupBy(key, "_block").agg(F.max(event).alias("_last")).select(
        key, "_block", F.max("_last").over(earlier).alias("_earlier"))
    found = F.coalesce("_near", "_earlier")
    return (placed.withColumn("_near", F.max(event).over(near)).join(summary, [key, "_block"])
                  .withColumn(event, F.when(found[at] >= F.col(at) - span, found))
                  .drop("_block", "_near", "_earlier"))
