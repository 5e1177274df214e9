"""The named text queries: each applies one operator to its whole table and reports per row."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import run_dir
from .common import map_batches, table
from .decontaminate import find_items
from .exact_dedup import exact_duplicates
from .filter_audit import TEXT_FILTERS, audit_filters, text_failures
from .language import identify_languages, learn_languages
from .line_dedup import drop_repeated_lines
from .near_dedup import near_duplicates
from .passage_dedup import repeated_passages
from .periodic_runs import collapse_runs
from .piece_tokenizer import encode_and_decode
from .quality import learn_quality, score_quality
from .suffix_dedup import drop_repeated_strings
from .token_files import read_token_files, write_token_files
from .warc import archive_pages


def part_of(ident: Column, parts: int) -> Column:
    """A stable part, 0 to parts - 1, for each id."""
    return F.pmod(F.crc32(ident.cast("string").cast("binary")), F.lit(parts))


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with equal texts (A-Z in any case); the largest id of a group stays."""
    found = exact_duplicates(table(spark, tables_dir, "documents"), keep="last")
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                        (F.col("id") == F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines of 40 or more characters that five or more documents hold, save in the newest document."""
    found = drop_repeated_lines(table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def sentencepiece(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the 32k piece vocabulary in TOKENIZER_DIR and decode it again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = encode_and_decode(table(spark, tables_dir, "documents"), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def warc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record and list the captures read back from the archives."""
    found = archive_pages(table(spark, tables_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), F.col("bytes").alias("payload_bytes"),
                        F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of word pairs are at least 80% alike; the smallest id of a group stays."""
    found = near_duplicates(table(spark, tables_dir, "documents"), shingle=2, percent=80)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence of a benchmark item in a document, with up to 5% of its characters edited."""
    found = find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "edits", "start", "end")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repeated passage that goes from a document, with its place and the documents that keep it."""
    return repeated_passages(table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every byte of a 400-byte string that also starts anywhere else in the documents."""
    found = drop_repeated_strings(table(spark, tables_dir, "documents"), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(F.col("id").alias("doc_id"), (F.octet_length("kept") + removed).alias("n_bytes"),
                        removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; a third of the documents is held out from learning."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    good = labels.where("quality = 1").select(F.col("doc_id").alias("id"))
    held_out = part_of(F.col("doc_id"), 3) == 1
    scorer = learn_quality(docs.where(~held_out), good)
    return score_quality(docs, scorer).select(
        F.col("id").alias("doc_id"), (part_of(F.col("id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language from its text; a quarter of the documents is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    network = learn_languages(docs.where(part_of(F.col("doc_id"), 4) != 2))
    return identify_languages(docs, network).select(
        F.col("id").alias("doc_id"), (part_of(F.col("id"), 4) == 2).alias("held_out"), F.col("lang").alias("lang_pred"),
        "score")


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove per language, at every step of every order."""
    cells = text_failures(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return audit_filters(cells, TEXT_FILTERS)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """CRC-32 of each row's ids as little-endian 32-bit integers."""
    for batch in batches:
        ids, ends = batch["ids"].values.to_numpy(), batch["ids"].offsets.to_pylist()
        data = memoryview(ids.astype("<u4")).cast("B")
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends, ends[1:], strict=False)]
        yield pa.record_batch([batch["id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                              names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_files(spark: SparkSession, tables_dir: str, end_id: int = 2) -> DataFrame:
    """Write every document's byte-level token ids to ORC files in id order, and check what is read back."""
    path = run_dir(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(table(spark, tables_dir, "documents"), tokenizer, path, end_id)
    return map_batches(read_token_files(spark, path), _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the run with the most periods, and digests of all runs and of the text without repeats."""
    best = F.aggregate("runs", F.element_at("runs", 1), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    found = collapse_runs(docs).select("*", F.when(F.size("runs") > 0, best).alias("best"))
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
