"""Batch jobs from files to files.

``top_scored_items_job`` and ``word_count_job`` read headerless CSV with a
declared schema (strictly: a wrong field count or a non-integer field fails
the job), compute their result and write it as headerless CSV.  They return
the written output read back with the output schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import aggregates as agg
from ..operators import ranking as rk
from ..sources import files

SCORED_ITEMS = "user_id BIGINT, item_id BIGINT, score BIGINT"
TOP_ITEMS = "user_id BIGINT, last_3_views STRING"
WORDS = "word STRING"
WORD_COUNTS = "word STRING, count BIGINT"


def top_scored_items_job(spark: SparkSession, input_path: str, output_path: str, k: int = 3) -> DataFrame:
    """Each user's k best-scored items (score desc, NULL last, item asc) as one comma-joined text."""
    rows = files.read_csv(spark, SCORED_ITEMS, input_path, strict=True)
    order = rk.score_order("score", ["item_id"])
    result = rk.top_k_list(rows, "user_id", "item_id", order, k, "last_3_views")
    files.write_csv(result, output_path)
    return files.read_csv(spark, TOP_ITEMS, output_path)


def word_count_job(spark: SparkSession, input_path: str, output_path: str, null_text: str) -> DataFrame:
    """Rows per exact word value (NULL is a group) from one-column CSV, written as CSV.

    A one-column file marks NULL with ``null_text``, since an empty line
    cannot stand for a row.  The two-column output writes NULL as an empty
    field and the empty word as ``""``.
    """
    words = files.read_csv(spark, WORDS, input_path, null_text=null_text, strict=True)
    counts = agg.count_by(words, "word", "count")
    files.write_csv(counts, output_path)
    return files.read_csv(spark, WORD_COUNTS, output_path)
