"""Access to a folder of input tables stored one Parquet file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.files import as_schema

SCHEMAS = {
    "user_behavior": "user_id BIGINT, item_id BIGINT, score BIGINT",
    "words": "word STRING",
    "payloads": "id BIGINT, contentstr STRING",
    "codebook": "line_no BIGINT, key STRING, value STRING",
    "coded_values": "a STRING",
    "number_pairs": "a INT, b INT",
    "buyer_orders": ("order_number BIGINT, price DECIMAL(32,2), "
                     "buyer STRUCT<first_name: STRING, last_name: STRING>, order_time TIMESTAMP_NTZ"),
    "topic_messages": ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                       "timestamp TIMESTAMP_NTZ, timestampType INT"),
    "random_rows": "id INT, data STRING",
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of ``<tables_dir>/<name>.parquet``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(as_schema(SCHEMAS[name]))
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """Path of a table for a file stream, which takes a single file only by a pattern."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_bytes_per_trigger: int = 2 << 30) -> DataFrame:
    """The same table, a file or a folder of part files, read as a stream.

    New files in the folder are new rows; a backlog is taken in batches of
    about ``max_bytes_per_trigger``.
    """
    return (spark.readStream.schema(as_schema(SCHEMAS[name])).option("maxBytesPerTrigger", str(max_bytes_per_trigger))
                 .parquet(stream_path(tables_dir, name)))

