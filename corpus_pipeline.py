"""Preparing a training corpus: from raw documents to decoded token sequences.

Each stage is a function of (spark, docs, tables_dir).  ``run`` applies them to
the ``documents`` table; every stage's result is written to the shared folder
and read back as the next one's input, so a lost executor repeats one stage
at most.  Documents without an id pass all filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import staged, table, without
from rillet.llm.decontaminate import drop_contaminated
from rillet.llm.exact_dedup import drop_exact_duplicates
from rillet.llm.near_dedup import drop_near_duplicates
from rillet.llm.piece_tokenizer import encode_and_decode
from rillet.llm.quality import learn_quality, score_quality


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier scores at 0.5 or more."""
    good = table(spark, tables_dir, "labels").where("quality = 1").select(F.col("doc_id").alias("id"))
    scores = score_quality(docs, learn_quality(docs, good))
    return without(docs, scores.where("score < 0.5"))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of equal texts."""
    return drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def free_of_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every remaining document, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(docs, model).select(F.col("id").alias("doc_id"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_contents),
    ("benchmark decontamination", free_of_benchmark),
    ("SentencePiece encoding", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), "corpus")
    return docs
