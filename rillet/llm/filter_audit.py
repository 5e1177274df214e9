"""How filters interact: what each one removes, alone and after others, in every order.

Documents are counted per set of filters that they fail, so that any number
of them becomes at most 2^n cells per part.  A walk in Gray-code order then
visits all subsets of filters, toggling one at a time.  Each cell counts its
failures among the filters that are on: its documents leave the running
survivors when that count rises from 0 and return when it falls back to 0.
The survivors of every subset are stored, and each step of each order is the
difference between two of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import ensure_shipped
from .common import map_batches, texts

CAPITALS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
TEXT_FILTERS = ["A", "B", "C", "D", "E"]
COPY = 1 << TEXT_FILTERS.index("E")
COUNTS = ["documents", "good", "toxic"]
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def failures(text: bytes) -> int:
    """The filters that a text fails by itself, as a bit mask.

    A: under 100 words; B: under 80% of the words are distinct; C: over 10% of
    the characters are A-Z; D: holds one of #$%&*|.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1
            | (100 * capitals > 10 * len(text.decode(errors="replace"))) << 2 | (len(text.translate(None, MARKS)) < len(text)) << 3)


def text_failures(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """Count documents per part and set of failed filters: (part, failed, documents, good, toxic).

    Filter E fails a text that a document with a smaller id holds as well.
    ``labels`` (doc_id, quality, toxic) marks good and toxic documents; one
    without a label is neither.  NULL text is empty text, a NULL part is the
    empty string, rows without an id are left out, and rows that share both
    the smallest id and the text pass E together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = texts(batch["text"])
            yield pa.record_batch([batch["id"], batch["part"], pa.array([failures(t) for t in found], pa.int32()),
                                   pa.array([hashlib.sha256(t).digest() for t in found], pa.binary())],
                                  names=["id", "part", "failed", "digest"])

    read = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
                       F.coalesce(docs[part_col].cast("string"), F.lit("")).alias("part")).where("id IS NOT NULL")
    judged = map_batches(read, run, "id long, part string, failed int, digest binary")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("is_good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("is_toxic"))
    rows = judged.join(marks, "id", "left").fillna(False, ["is_good", "is_toxic"])
    # Copies are counted by id first and by kind of document next, so that what is left of a text,
    # however common, is a few rows.
    kinds = ["digest", "part", "failed", "is_good", "is_toxic"]
    counted = (rows.groupBy("id", *kinds).agg(F.count(F.lit(1)).alias("n"))
                   .groupBy(*kinds).agg(F.sum("n").alias("n"), F.min("id").alias("first"), F.min_by("n", "id").alias("firsts")))
    first = F.min("first").over(Window.partitionBy("digest"))
    passing = F.when(F.col("first") == F.col("first_of_all"), F.col("firsts")).otherwise(0)
    split = F.explode(F.array(F.struct(F.col("failed"), passing.alias("documents")),
                              F.struct((F.col("failed") + COPY).alias("failed"), (F.col("n") - passing).alias("documents"))))
    cells = counted.withColumn("first_of_all", first).select("part", "is_good", "is_toxic", split.alias("cell"))
    n = F.col("cell.documents")
    return cells.groupBy("part", F.col("cell.failed").alias("failed")).agg(
        F.sum(n).alias("documents"), F.sum(F.when(F.col("is_good"), n).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("is_toxic"), n).otherwise(0)).alias("toxic"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left when the filters of each subset are on.

    Row m of ``cells`` holds the counts of documents that fail exactly the
    filters in m; row s of the result holds the counts that pass all filters in s.
    """
    left, masks = np.zeros_like(cells), np.arange(len(cells))
    failing, running, on = np.zeros(len(cells), int), cells.sum(axis=0), 0
    left[0] = running
    for step in range(1, len(cells)):
        toggled = step & -step
        on ^= toggled
        touched = (masks & toggled) > 0
        if on & toggled:
            running = running - cells[touched & (failing == 0)].sum(axis=0)
            failing[touched] += 1
        else:
            failing[touched] -= 1
            running = running + cells[touched & (failing == 0)].sum(axis=0)
        left[on] = running
    return left


def steps(left: np.ndarray, filters: Sequence[str]) -> list[tuple]:
    """Every step of every order of the filters, from the survivors of every subset."""
    everything, shares, found = len(left) - 1, [0] * len(filters), []
    for order in permutations(range(len(filters))):
        on = 0
        for step, which in enumerate(order, 1):
            gone = left[on] - left[on | 1 << which]
            failed = left[0][0] - left[1 << which][0]
            alone = left[everything ^ 1 << which][0] - left[everything][0]
            on |= 1 << which
            shares[which] += int(gone[0])
            found.append((which, "".join(filters[f] for f in order), step, left[on][0], gone[0], failed - gone[0], alone,
                          gone[1], gone[2]))
    return [(*step, shares[which]) for which, *step in found]


def audit_filters(cells: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row per part, order of the filters and step; see ``STEPS``.

    ``cells`` is (part, failed, documents, good, toxic) with bit n of
    ``failed`` set for a failure of ``filters[n]``; a part has at most 2^n rows.
    ``redundant`` counts documents that fail the step's filter but went
    earlier, ``unique_fails`` those that fail no other filter, and ``shapley``
    is the filter's ``removed`` summed over all orders.
    """
    ensure_shipped(cells.sparkSession)
    filters = list(filters)
    columns = [field.split()[0] for field in STEPS.split(", ")]

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((1 << len(filters), len(COUNTS)), np.int64)
        np.add.at(table, rows["failed"].to_numpy(), rows[COUNTS].to_numpy())
        return pd.DataFrame([(rows["part"].iat[0], *step) for step in steps(survivors(table), filters)], columns=columns)

    return cells.groupBy("part").applyInPandas(audit, STEPS)
