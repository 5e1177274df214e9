"""A dictionary decoder that loads a side file shipped with the job.

The dictionary is a headerless two-column CSV ``key,value`` inside an
archive added with ``SparkContext.addArchive``.  Each Python worker reads it
once, on first use, and keeps it for every later batch and task; lines are
applied in file order, so a later line for the same key wins.  Both columns
stay text.  An unquoted empty field is NULL and ``""`` is the empty text, so
a key may map to NULL (which decodes to NULL) or to the empty text.

Decoding runs as an iterator pandas UDF: rows arrive in Arrow batches and
each batch is mapped through the in-memory dictionary.
"""

from __future__ import annotations

import csv
import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..runtime import ensure_shipped

_LOADED: dict[str, dict] = {}


def load(path: str) -> dict:
    """Read ``path`` into a dict once per process (later lines override earlier ones)."""
    table = _LOADED.get(path)
    if table is None:
        table = {}
        with open(path, newline="", encoding="utf-8") as fh:
            for row in csv.reader(fh, quoting=csv.QUOTE_NOTNULL, strict=True):
                if len(row) != 2:
                    raise ValueError(f"dictionary line with {len(row)} fields in {path}")
                key, value = row
                table["" if key is None else key] = value
        _LOADED[path] = table
    return table


def ship(spark: SparkSession, archive: str) -> str:
    """Add the archive, and this package with the decoder's module, to the job.

    Returns the name workers resolve the archive by; it is new for each call,
    so archives with the same file name keep their own dictionaries.
    """
    ensure_shipped(spark)
    name = f"dictionary-{uuid.uuid4().hex}"
    spark.sparkContext.addArchive(f"{archive}#{name}")
    return name


def decoder(archive_name: str, member: str, default: str = "unknown"):
    """Pandas UDF mapping text to its dictionary value, ``default`` for misses and NULL."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = load(os.path.join(SparkFiles.get(archive_name), member))
        for values in batches:
            yield pd.Series([default if v is None else table.get(v, default) for v in values],
                            dtype=object)

    return decode
