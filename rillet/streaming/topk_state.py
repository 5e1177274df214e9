"""Per-key top-k rows maintained over a stream, in a table keyed by the caller's key.

The best k rows of every key in a micro-batch are ranked together with the rows
kept so far, and only the table's parts that hold such keys are written anew.  Ranking is Spark's own ``top_k``, which
limits rows before and after its one shuffle, so a key with a large share of
a batch forwards k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.ranking import score_order, top_k, top_k_list
from .sinks import CurrentTable


def keep_top_k(table: CurrentTable, key: str, score: str, item: str, k: int):
    """A foreachBatch function that merges each batch into ``table`` (key, score, item)."""
    def best(rows: DataFrame) -> DataFrame:
        return top_k(rows, key, score_order(score, [item]), k, "_rank").drop("_rank")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(best(batch.select(key, score, item)), [key], batch_id, best)
    return handle


def current_lists(spark: SparkSession, table: CurrentTable, key: str, score: str, item: str, k: int,
                  out: str) -> DataFrame:
    """One row per key: its current top-k items as text."""
    return top_k_list(table.read(spark), key, item, score_order(score, [item]), k, out)
