"""Passing each topic record on once, with the seen offsets kept as ranges.

Offsets of a partition are mostly consecutive, so a few (first, last) ranges
per partition stand for all records ever seen, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sinks import CurrentTable

RECORD_ID = ["topic", "partition", "offset"]
RANGES = "topic STRING, partition INT, first BIGINT, last BIGINT"


def unseen(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """The batch's records outside the ``seen`` ranges, each (topic, partition, offset) once."""
    ranges = (seen.groupBy(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"))
                  .agg(F.collect_list(F.struct("first", "last")).alias("_ranges")))
    joined = batch.dropDuplicates(RECORD_ID).join(
        ranges, (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition")), "left")
    known = F.exists("_ranges", lambda r: F.col("offset").between(r["first"], r["last"]))
    return joined.where(~F.coalesce(known, F.lit(False))).select(*batch.columns)


def offset_ranges(batch: DataFrame, block: int = 1_000_000) -> DataFrame:
    """The batch's offsets as ranges inside blocks, so that one partition is spread over many tasks."""
    offsets = batch.select("topic", "partition", F.expr(f"offset div {block}").alias("block"),
                           F.col("offset").alias("first"), F.col("offset").alias("last")).distinct()
    return joined_ranges(offsets, "topic", "partition", "block").drop("block")


def joined_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """The ranges of each key, those that touch or overlap made one."""
    earlier = Window.partitionBy(*keys).orderBy("first", "last")
    reach = F.max("last").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("_new", (F.col("first") > F.coalesce(reach + 1, F.lit(-2**63))).cast("int"))
    return (starts.withColumn("_range", F.sum("_new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
                  .groupBy(*keys, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                  .drop("_range"))


def once_per_record(handle: Callable[[DataFrame, int, Callable[[DataFrame], None]], None],
                    folder: str) -> Callable[[DataFrame, int], None]:
    """Give ``handle`` only records not seen in earlier batches; a replayed batch is judged as at first.

    Once its outputs are written, ``handle`` passes these records, cached if it
    can, to the function that it gets as its third argument, which notes their offsets.
    """
    table = CurrentTable(folder, RANGES)

    def run(batch: DataFrame, batch_id: int) -> None:
        def note(records: DataFrame) -> None:
            table.merge(offset_ranges(records), ["topic", "partition"], batch_id,
                        lambda ranges: joined_ranges(ranges, "topic", "partition"))

        handle(unseen(batch, table.before(batch.sparkSession, batch_id)), batch_id, note)
    return run
