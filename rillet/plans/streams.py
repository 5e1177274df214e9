"""Streaming queries over a folder of input tables.

Each function starts its job on the table read as a file stream, lets it
catch up with all available input, and returns the job's output table read
back in batch.  Outputs and checkpoints live in a fresh run folder under the
session's shared checkpoint folder; calling the job again with the same
folders would resume from the checkpoint and add only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import udfs
from ..operators import lookup as lk
from ..sources import files, topics
from ..streaming import jobs, sinks
from ..streaming.topk_state import current_lists
from ..workspace import run_dir
from .inputs import SCHEMAS, stream_path, table_stream
from .udf_jobs import add

SOURCE_TOPIC = "source_topic"
SINK_TOPIC = "sink_topic"
GROUP_ID = "test_group"
PRINT_PATTERN = r"(?s)^\+I\((.*)\)$"


def printed_values(spark: SparkSession, folder: str) -> DataFrame:
    """The single value of each ``+I(v)`` line in a text folder (``null`` is NULL)."""
    text = spark.read.text(folder).select(F.regexp_extract("value", PRINT_PATTERN, 1).alias("v"))
    return text.select(F.when(F.col("v") != F.lit("null"), F.col("v")).alias("v"))


# ---------------------------------------------------------------- files

def rows_to_csv_stream_job(spark: SparkSession, tables_dir: str, interval: str = "3 seconds") -> DataFrame:
    """random_rows streamed into CSV files committed every ``interval``; read back committed rows."""
    work = run_dir(spark, "rows_to_csv")
    query = jobs.rows_to_csv(table_stream(spark, tables_dir, "random_rows"), f"{work}/csv",
                             f"{work}/checkpoint", interval)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return files.read_csv(spark, SCHEMAS["random_rows"], f"{work}/csv")


def pair_sum_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """number_pairs streamed through the SQL-registered vectorised ``add``; sums printed as lines."""
    work = run_dir(spark, "pair_sums")
    udfs.register(spark, "add", udfs.vectorized(add, "long"))
    jobs.sql_function_sums(spark, table_stream(spark, tables_dir, "number_pairs"), "add",
                           f"{work}/printed", f"{work}/checkpoint")
    return printed_values(spark, f"{work}/printed").select(F.col("v").cast("long").alias("c"))


# ---------------------------------------------------------------- running aggregates

def stream_word_count(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Running word counts over the words table read as a stream; the counts per word so far.

    With the ``work`` folder of an earlier call it resumes there and counts
    only what has arrived since.
    """
    work = work or run_dir(spark, "stream_word_count")
    jobs.running_counts(spark, table_stream(spark, tables_dir, "words"), "word",
                        f"{work}/changelog", f"{work}/checkpoint")
    changelog = sinks.BatchFolder(f"{work}/changelog").read(spark, "word STRING, count BIGINT")
    return sinks.latest_by_key(changelog, ["word"], ["count"])


def stream_top3_lists(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per-user top-k item lists maintained over a user_behavior stream; the final lists."""
    work = run_dir(spark, "stream_top3_lists")
    best = sinks.CurrentTable(f"{work}/best", "user_id BIGINT, score BIGINT, item_id BIGINT")
    jobs.running_top_k(table_stream(spark, tables_dir, "user_behavior"), "user_id", "score", "item_id", k, best,
                       f"{work}/checkpoint")
    return current_lists(spark, best, "user_id", "score", "item_id", k, "last_3_views")


# ---------------------------------------------------------------- topics

def source_topic(tables_dir: str) -> topics.TopicSpec:
    """The captured source topic: topic_messages records in the tables folder."""
    return topics.TopicSpec(topic=SOURCE_TOPIC, folder=stream_path(tables_dir, "topic_messages"),
                            group_id=GROUP_ID)


def _relay(spark: SparkSession, tables_dir: str, job: str, dedupe: bool, offsets: bool):
    """Run the relay over the captured source topic into a fresh run folder."""
    work = run_dir(spark, job)
    outputs = jobs.TopicOutputs(sink=topics.TopicSpec(topic=SINK_TOPIC, folder=f"{work}/sink_topic"),
                                dead_letters=f"{work}/dead_letters")
    source = source_topic(tables_dir)
    records = topics.read_topic(spark, source)
    jobs.relay(records, outputs, f"{work}/checkpoint", dedupe=dedupe,
               offsets=f"{work}/offsets" if offsets else None, group_id=GROUP_ID, source=source)
    return work, outputs


def published(spark: SparkSession, folder: str) -> DataFrame:
    """Messages published to a folder topic (one sub-folder per micro-batch)."""
    schema = "key BINARY, value STRING, headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
    return sinks.BatchFolder(folder).read(spark, schema)


def topic_relay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay field a of source_topic to sink_topic; undecodable records go to dead letters."""
    _work, outputs = _relay(spark, tables_dir, "topic_relay", dedupe=False, offsets=False)
    return published(spark, outputs.sink.folder).select("value")


def header(name: str):
    """Text value of the named message header."""
    hit = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.element_at(hit, 1)["value"].cast("string")


def topic_dedup_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay each (partition, offset) once, dropping redelivered copies."""
    _work, outputs = _relay(spark, tables_dir, "topic_dedup_relay", dedupe=True, offsets=False)
    return published(spark, outputs.sink.folder).select(
        header("source_partition").cast("int").alias("partition"),
        header("source_offset").cast("long").alias("offset"), "value")


def topic_group_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relay's consumed position per topic partition under consumer group test_group.

    Spark keeps the authoritative offsets in its checkpoint; this table is
    the progress record for outside tools (the next offset to consume).
    """
    work, _outputs = _relay(spark, tables_dir, "topic_group_offsets", dedupe=False, offsets=True)
    progress = sinks.BatchFolder(f"{work}/offsets").read(
        spark, "group_id STRING, topic STRING, partition INT, next_offset BIGINT")
    return progress.groupBy("group_id", "topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def topic_ingest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded source_topic records, once per (partition, offset), into a table."""
    work = run_dir(spark, "topic_ingest")
    records = topics.read_topic(spark, source_topic(tables_dir))
    jobs.ingest_records(records, f"{work}/table", f"{work}/dead_letters", f"{work}/checkpoint")
    schema = "partition INT, offset BIGINT, timestamp TIMESTAMP_NTZ, a STRING, b INT"
    return sinks.BatchFolder(f"{work}/table").read(spark, schema).select(
        "partition", "offset", "timestamp", "a", "b")


def topic_ingest_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that the ingest of source_topic could not decode, once per (partition, offset)."""
    work = run_dir(spark, "topic_ingest")
    jobs.ingest_records(topics.read_topic(spark, source_topic(tables_dir)), f"{work}/table", f"{work}/dead_letters",
                        f"{work}/checkpoint")
    schema = "partition INT, offset BIGINT, reason STRING, value BINARY"
    return sinks.BatchFolder(f"{work}/dead_letters").read(spark, schema).drop(sinks.BATCH_COLUMN)


def topic_current_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of every source_topic key, kept by a stream that upserts and deletes."""
    work = run_dir(spark, "topic_current_table")
    table = sinks.CurrentTable(f"{work}/table", jobs.CURRENT_RECORDS)
    jobs.keep_current_records(topics.read_topic(spark, source_topic(tables_dir)), table, f"{work}/dead_letters",
                              f"{work}/checkpoint")
    return table.read(spark).where(~F.col("deleted")).drop("deleted")


def device_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions of every device in source_topic, split at more than 30 minutes of silence."""
    work = run_dir(spark, "device_sessions")
    table = sinks.CurrentTable(f"{work}/sessions", jobs.SESSIONS)
    jobs.keep_sessions(topics.read_topic(spark, source_topic(tables_dir)), table, f"{work}/checkpoint")
    return table.read(spark)


def orders_per_hour_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per hour of order_time, late orders counted in their own hour."""
    work = run_dir(spark, "orders_per_hour")
    table = sinks.CurrentTable(f"{work}/hours", "hour TIMESTAMP_NTZ, orders BIGINT, revenue DECIMAL(38,2)")
    jobs.hourly_revenue(table_stream(spark, tables_dir, "buyer_orders"), table, f"{work}/checkpoint")
    return table.read(spark)


# ---------------------------------------------------------------- jobs over staged files

def json_tag_filter(spark: SparkSession, json_dir: str, work: str, tag: str = "a") -> DataFrame:
    """Stream JSON lines (id, contentstr); print ids whose payload has item_id and tag ``tag``."""
    stream = spark.readStream.schema(files.as_schema(SCHEMAS["payloads"])).options(
        **files.json_read_options(strict=True)).json(json_dir)
    jobs.filter_tagged_payloads(stream, f"{work}/printed", f"{work}/quarantine", f"{work}/checkpoint", tag)
    return printed_values(spark, f"{work}/printed").select(F.col("v").cast("long").alias("id"))


def payload_ingest(spark: SparkSession, json_dir: str, work: str) -> DataFrame:
    """Stream JSON lines into the attribute table; invalid payloads to quarantine."""
    stream = spark.readStream.schema(files.as_schema(SCHEMAS["payloads"])).options(
        **files.json_read_options(strict=True)).json(json_dir)
    jobs.ingest_payloads(stream, f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint")
    return sinks.BatchFolder(f"{work}/table").read(spark, "id BIGINT, item_id STRING, tag STRING").select(
        "id", "item_id", "tag")


def payload_rejects(spark: SparkSession, json_dir: str, work: str) -> DataFrame:
    """The quarantine table of the payload ingest: every invalid payload with its reason."""
    payload_ingest(spark, json_dir, work)
    schema = "id BIGINT, contentstr STRING, reason STRING"
    return sinks.BatchFolder(f"{work}/quarantine").read(spark, schema).drop(sinks.BATCH_COLUMN)


def dictionary_file(spark: SparkSession, path: str) -> DataFrame:
    """A headerless ``key,value`` CSV side file resolved to one row per key (later line wins).

    Multi-line CSV files are read whole, one task per file in path order, so
    ``monotonically_increasing_id`` follows the line order.
    """
    lines = files.read_csv(spark, "key STRING, value STRING", path).withColumn(
        "line_no", F.monotonically_increasing_id())
    return lk.resolve_latest(lines, "key", "value", "line_no")


def codebook_decode(spark: SparkSession, values_dir: str, null_text: str, dictionary_path: str,
                    work: str, default: str = "unknown") -> DataFrame:
    """Stream one-column CSV values, decode through the side dictionary, print the results."""
    stream = spark.readStream.schema(files.as_schema(SCHEMAS["coded_values"])).options(
        **files.csv_read_options(null_text)).csv(values_dir)
    # Resolve the side file once into a small table; every micro-batch joins that table.
    dictionary_dir = f"{work}/dictionary"
    dictionary_file(spark, dictionary_path).write.parquet(dictionary_dir)
    dictionary = spark.read.parquet(dictionary_dir)
    jobs.decode_and_print(stream, "a", dictionary, f"{work}/printed", f"{work}/table",
                          f"{work}/checkpoint", default)
    return sinks.BatchFolder(f"{work}/table").read(spark, "a STRING").select("a")
