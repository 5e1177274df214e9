"""Removing lines that many documents repeat, with levelled sorted runs of line hashes.

The index works like a log-structured merge tree.  Documents arrive in
batches from the largest id down.  A batch becomes one sorted run of
(line hash, documents, largest id); whenever a level holds ``fanout`` runs
they are merged into one run of the next level.  Merging also settles keys:
a line already found in ``min_docs`` documents has its final owner, because
later batches hold smaller ids only.  Each new batch is therefore first
anti-joined with the settled keys of the runs and adds only what is left.

Everything is expressed with DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import run_dir
from .common import id_text, staged

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text):
    """Lower-case A-Z only; ``lower`` is faster and the same where every character is ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


class LineRuns:
    """Line hashes of the batches seen so far, as levels of sorted runs in the shared folder."""

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 2):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.folder = run_dir(spark, "line_runs")
        self.levels: list[list[DataFrame]] = []
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (id, key) rows; its ids must lie below those of earlier batches."""
        own = (lines.groupBy("key", "id").agg(F.lit(1).alias("n"))
                    .groupBy("key").agg(F.count("*").alias("docs"), F.max("id").alias("owner")))
        for run in self._runs():
            settled = run.where(F.col("docs") >= self.min_docs).select("key")
            own = own.join(settled, "key", "left_anti")
        self._push(self._write(own), 0)

    def frequent(self) -> DataFrame:
        """(key, owner) of every line held by at least ``min_docs`` documents."""
        return self._merge(self._runs()).where(F.col("docs") >= self.min_docs).select("key", "owner")

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _write(self, run: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.folder}/run={self.written}"
        run.sortWithinPartitions("key").write.parquet(path)
        return self.spark.read.schema(run.schema).parquet(path)

    def _merge(self, runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs).groupBy("key")
                .agg(F.sum("docs").alias("docs"), F.max("owner").alias("owner")))

    def _push(self, run: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = self._write(self._merge(self.levels[level]))
            self.levels[level] = []
            self._push(merged, level + 1)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                        min_docs: int = 5, batches: int = 4) -> DataFrame:
    """One row per document: (id, kept, n_lines, n_dropped), ``kept`` being the text without repeated lines.

    A line's key is the line without ASCII blanks at its ends and with A-Z
    lower-cased.  Keys of at least ``min_chars`` characters that occur in at
    least ``min_docs`` documents lose all their lines except in the document
    with the largest id.  NULL or empty text is one empty line.  Documents
    without an id are left out; rows that repeat an id count as one document,
    and each gets its own answer row.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    # Rows that share an id can hold different texts, so the text's hash tells their lines apart.
    rows = id_text(docs, id_col, text_col).select("id", F.xxhash64("text").alias("row"), F.split("text", "\n", -1).alias("lines"))
    key = F.btrim(F.col("line"), F.lit(BLANKS))
    keyed = (rows.select("id", "row", F.posexplode("lines").alias("at", "line"))
                 .select("id", "row", "at", key.alias("line")).where(F.char_length("line") >= min_chars)
                 .select("id", "row", "at", F.unhex(F.md5(ascii_lower(F.col("line")))).alias("key")))
    lines = staged(keyed, "line_keys")
    low, high = lines.agg(F.min("id"), F.max("id")).first()
    runs = LineRuns(spark, min_docs)
    edges = [high + 1 - (high + 1 - low) * i // batches for i in range(batches + 1)] if low is not None else [0, 0]
    for above, below in zip(edges, edges[1:], strict=False):
        runs.add(lines.where((F.col("id") < above) & (F.col("id") >= below)))
    gone = (lines.join(runs.frequent(), "key").where("id <> owner")
                 .groupBy("id", "row").agg(F.collect_set("at").alias("gone")))
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    stay = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(
        F.transform(F.array_except(every, F.col("gone")), lambda i: F.get(F.col("lines"), i)))
    return rows.join(gone, ["id", "row"], "left").select(
        "id", F.array_join(stay, "\n").alias("kept"), F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_dropped"))
