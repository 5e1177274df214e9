"""Shared pieces of the text operators: scans of (id, text), staged tables and Arrow batches.

Rows whose id is NULL cannot be referred to by a result, so reports leave
them out; filters built on reports keep them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import ensure_shipped
from ..workspace import run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def id_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns an operator reads, as (id, text); NULL text is empty text."""
    return (docs.select(docs[id_col].cast("long").alias("id"),
                        F.coalesce(docs[text_col], F.lit("")).alias("text"))
                .where("id IS NOT NULL"))


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps do not repeat its work."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the workers."""
    ensure_shipped(df.sparkSession)
    return df.mapInArrow(fn, schema)


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column without NULLs."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.view(kind).to_pylist() if column.offset == 0 else column.cast(kind).to_pylist()


def without(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` minus the rows whose id is in ``ids.id``; rows without an id stay."""
    gone = ids.select(F.col("id").alias("gone_id"))
    return docs.join(gone, docs[id_col] == gone["gone_id"], "left_anti")
