"""Queries that run users' own Python functions.

``parse_payload`` and ``add`` stand for functions a user brings: a typed
row function returning a string map, and a vectorised two-integer sum.
The built-in equivalents (``json_attrs``, ``add_widened``) give the same
rows without leaving the JVM; these queries exist for user logic that
Spark's functions cannot express.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import side_dictionary, udfs
from ..functions.json_fields import parse_json, value_text
from ..workspace import run_dir
from .inputs import table


PAYLOAD_KEYS = ("item_id", "tag")


def parse_payload(text: str) -> dict:
    """Parse payload JSON and keep item_id and tag as text.

    item_id: a string as is, JSON null as 'None', anything else in compact
    JSON spelling.  tag: a string as is, JSON null as NULL, anything else in
    compact JSON spelling.  Raises on text that is not a JSON object.
    """
    content = parse_json(text)
    if not isinstance(content, dict):
        raise ValueError(f"payload is a JSON {type(content).__name__}, not an object")
    found = {name: content[name] for name in PAYLOAD_KEYS if name in content}
    missing = {"item_id": "None", "tag": None}  # what a JSON null becomes
    return {name: missing[name] if value is None else value_text(value) for name, value in found.items()}


def add(a: pd.Series, b: pd.Series) -> pd.Series:
    """Exact 64-bit sum of two integer batches; NULL when either side is NULL.

    Both inputs are widened to nullable 64-bit integers first, so the sum
    neither wraps at the 32-bit limits nor depends on whether the batch
    happens to contain a NULL.
    """
    return a.astype("Int64") + b.astype("Int64")


def parsed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """payloads with ``_r``: the user's parse result or its error."""
    parse = udfs.scalar(parse_payload, "map<string,string>")
    rows = table(spark, tables_dir, "payloads")
    return rows.withColumn("_r", parse(F.col("contentstr")))


def udf_scalar_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads parsed by the user's function; rows it rejects go to a quarantine table.

    The function runs once per row: all rows are written once, parted by
    outcome, and the valid part is returned.
    """
    outcome = f"{run_dir(spark, 'udf_scalar_map')}/parsed"
    parsed = parsed_payloads(spark, tables_dir).withColumn("rejected", F.col("_r.error").isNotNull())
    parsed.write.partitionBy("rejected").parquet(outcome)
    written = spark.read.schema(parsed.schema).parquet(outcome)
    return written.where(~F.col("rejected")).select("id", F.col("_r.value").alias("content"))


def rejects(parsed: DataFrame) -> DataFrame:
    """Rows the user's function raised on, with the error text."""
    return parsed.where(F.col("_r.error").isNotNull()).select("id", "contentstr", F.col("_r.error").alias("error"))


def udf_scalar_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine for ``udf_scalar_map``: rows the function could not parse, with its error."""
    return rejects(parsed_payloads(spark, tables_dir))


def udf_vectorized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """a, b and c from the user's vectorised sum."""
    add_udf = udfs.vectorized(add, "long")
    pairs = table(spark, tables_dir, "number_pairs")
    return pairs.select("a", "b", add_udf("a", "b").alias("c"))


def udf_in_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sum registered as ``add`` and called from SQL as ``ADD``."""
    udfs.register(spark, "add", udfs.vectorized(add, "long"))
    return spark.sql("SELECT ADD(a, b) AS c FROM {pairs}", pairs=table(spark, tables_dir, "number_pairs"))


def decode_with_side_file(spark: SparkSession, values: DataFrame, col: str, archive: str, member: str,
                          default: str = "unknown", out: str = "decoded") -> DataFrame:
    """Decode ``col`` through a dictionary CSV shipped inside ``archive``."""
    name = side_dictionary.ship(spark, archive)
    decode = side_dictionary.decoder(name, member, default)
    return values.select(*values.columns, decode(F.col(col)).alias(out))
