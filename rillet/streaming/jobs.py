"""Structured Streaming jobs.

Every job takes a streaming DataFrame, output folders and a checkpoint
folder, and returns the started ``StreamingQuery``.  ``interval=None``
processes everything available and stops (an available-now trigger);
otherwise the job keeps running with a processing-time trigger, committing
one micro-batch per interval.  Restarting with the same checkpoint resumes
after the last committed batch: file sinks and batch folders never repeat
or lose a row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.json_fields import with_binary_object_fields, with_object_fields
from ..functions.scalars import print_line
from ..operators import lookup as lk
from ..sources import topics
from ..sources.files import csv_write_options
from . import sinks
from .seen_offsets import once_per_record
from .topk_state import keep_top_k


# ---------------------------------------------------------------- files

def rows_to_csv(stream: DataFrame, out: str, checkpoint: str, interval: str | None = "3 seconds",
                null_text: str = "") -> StreamingQuery:
    """Append rows to headerless CSV files, one commit per trigger interval.

    The file sink records each committed batch in ``_spark_metadata``;
    readers that go through Spark see only committed files, so a batch
    interrupted mid-write is invisible and rewritten on restart.
    """
    writer = (stream.writeStream.format("csv").options(**csv_write_options(null_text))
                    .outputMode("append").option("path", out))
    return sinks.start(writer, checkpoint, interval, None)


def print_rows(stream: DataFrame, out: str, checkpoint: str, interval: str | None = None,
               cols: list[str] | None = None) -> StreamingQuery:
    """Render each row as a ``+I(...)`` text line into a text file sink."""
    cols = cols or stream.columns
    lines = stream.select(print_line(*cols).alias("value"))
    writer = lines.writeStream.format("text").outputMode("append").option("path", out)
    return sinks.start(writer, checkpoint, interval, None)


# ---------------------------------------------------------------- user function

def sql_function_sums(spark: SparkSession, stream: DataFrame, function: str, out: str, checkpoint: str,
                      interval: str | None = None) -> StreamingQuery:
    """``<function>(a, b) AS c`` evaluated in SQL over the stream, printed as text lines."""
    sums = stream.selectExpr(f"{function}(a, b) AS c")
    return print_rows(sums, out, checkpoint, interval, ["c"])


# ---------------------------------------------------------------- JSON payloads

PAYLOAD_KEYS = ["item_id", "tag"]


def with_payload_fields(batch: DataFrame, col: str = "contentstr") -> DataFrame:
    return with_object_fields(batch, col, PAYLOAD_KEYS, "_f")


def payload_columns() -> list:
    f = F.col("_f")
    item = F.when(f["item_id_null"], F.lit("None")).otherwise(f["item_id_text"])
    return [F.col("id"), item.alias("item_id"), f["tag_text"].alias("tag")]


def quarantine_columns(col: str = "contentstr") -> list:
    return [F.col("id"), F.col(col), F.col("_f.reason").alias("reason")]


def ingest_payloads(stream: DataFrame, table: str, quarantine: str, checkpoint: str,
                    interval: str | None = None) -> StreamingQuery:
    """Valid payloads to ``table`` (id, item_id, tag); the rest to ``quarantine`` with a reason."""
    handle = sinks.fan_out([
        (sinks.BatchFolder(table), lambda b: b.where(F.col("_f.reason").isNull()).select(*payload_columns())),
        (sinks.BatchFolder(quarantine), lambda b: b.where(F.col("_f.reason").isNotNull()).select(
            *quarantine_columns())),
    ], prepare=with_payload_fields)
    return sinks.start(stream.writeStream.foreachBatch(handle), checkpoint, interval)


def filter_tagged_payloads(stream: DataFrame, printed: str, quarantine: str, checkpoint: str,
                           tag: str = "a", interval: str | None = None) -> StreamingQuery:
    """Print ids of payloads having item_id and a string tag equal to ``tag``; quarantine invalid ones."""
    def kept(b: DataFrame) -> DataFrame:
        f = F.col("_f")
        hit = f["reason"].isNull() & f["item_id_present"] & f["tag_string"] & (f["tag_text"] == F.lit(tag))
        return b.where(hit).select(print_line("id").alias("value"))

    handle = sinks.fan_out([
        (sinks.text_folder(printed), kept),
        (sinks.BatchFolder(quarantine), lambda b: b.where(F.col("_f.reason").isNotNull()).select(
            "id", "contentstr")),
    ], prepare=with_payload_fields)
    return sinks.start(stream.writeStream.foreachBatch(handle), checkpoint, interval)


# ---------------------------------------------------------------- dictionary decoding

def decode_and_print(stream: DataFrame, col: str, dictionary: DataFrame, printed: str, table: str,
                     checkpoint: str, default: str = "unknown", interval: str | None = None) -> StreamingQuery:
    """Replace each value by its dictionary value (or ``default``), print it and keep it as a table.

    The dictionary is a static, resolved (one row per key) DataFrame joined
    to every micro-batch; it is broadcast when its size allows.
    """
    decoded = lk.lookup_default(stream, col, dictionary, default, out="_decoded").select(
        F.col("_decoded").alias(col))
    handle = sinks.fan_out([
        (sinks.text_folder(printed), lambda b: b.select(print_line(col).alias("value"))),
        (sinks.BatchFolder(table), lambda b: b),
    ])
    return sinks.start(decoded.writeStream.foreachBatch(handle), checkpoint, interval)


# ---------------------------------------------------------------- running aggregates

def running_counts(spark: SparkSession, stream: DataFrame, key: str, changelog: str, checkpoint: str,
                   interval: str | None = None) -> StreamingQuery:
    """Running row count per key; each batch appends the keys whose count changed."""
    sinks.prefer_rocksdb_state(spark)
    counts = stream.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    handle = sinks.fan_out([(sinks.BatchFolder(changelog), lambda b: b)])
    writer = counts.writeStream.outputMode("update").foreachBatch(handle)
    return sinks.start(writer, checkpoint, interval)


def running_top_k(stream: DataFrame, key: str, score: str, item: str, k: int, table: sinks.CurrentTable,
                  checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Keep each key's k best rows (key, score, item) in ``table``, which every batch brings up to date."""
    return sinks.start(stream.writeStream.foreachBatch(keep_top_k(table, key, score, item, k)), checkpoint, interval)


# ---------------------------------------------------------------- topics

MESSAGE_KEYS = ["a", "b"]


def decode_records(records: DataFrame) -> DataFrame:
    return with_binary_object_fields(records, "value", MESSAGE_KEYS, "_f")


def dead_letter_columns() -> list:
    return [F.col("partition"), F.col("offset"), F.col("_f.reason").alias("reason"), F.col("value")]


def is_dead_letter():
    return F.col("_f.reason").isNotNull() & (F.col("_f.reason") != F.lit("null"))


def relay_message():
    """JSON object with the single key ``a`` (NULL written as JSON null)."""
    return topics.encode_json(F.col("_f.a_text").alias("a"))


def source_headers():
    """Broker headers carrying the source record's partition and offset."""
    return F.array(
        F.struct(F.lit("source_partition").alias("key"), F.col("partition").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("source_offset").alias("key"), F.col("offset").cast("string").cast("binary").alias("value")))


@dataclass
class TopicOutputs:
    sink: topics.TopicSpec
    dead_letters: str


def relay(stream: DataFrame, outputs: TopicOutputs, checkpoint: str, dedupe: bool = False,
          offsets: str | None = None, group_id: str | None = None,
          interval: str | None = None, source: topics.TopicSpec | None = None) -> StreamingQuery:
    """Decode records, publish ``{"a": ...}`` to the sink topic, set undecodable ones aside.

    With ``dedupe`` a record redelivered with the same (topic, partition,
    offset) is published once, also across restarts (ranges of seen offsets
    live beside the checkpoint).  With ``offsets`` every batch also
    records, per topic partition, the next offset to consume under
    ``group_id``, so progress can be watched from outside the job; when the
    ``source`` topic lives on a broker, the same offsets are also committed
    to its consumer group after the batch is written.
    """
    def publish_batch(b: DataFrame) -> DataFrame:
        return b.where(F.col("_f.reason").isNull()).select(
            F.col("key"), relay_message().alias("value"), source_headers().alias("headers"))

    outs = [
        (_TopicFolder(outputs.sink), publish_batch),
        (sinks.BatchFolder(outputs.dead_letters), lambda b: b.where(is_dead_letter()).select(
            *dead_letter_columns())),
    ]
    if offsets:
        outs.append((_OffsetsFolder(offsets, source), lambda b: consumed_offsets(b, group_id or "")))
    handle = sinks.fan_out(outs, prepare=decode_records)
    if dedupe:
        handle = once_per_record(handle, f"{checkpoint}/seen_offsets")
    return sinks.start(stream.writeStream.foreachBatch(handle), checkpoint, interval)


def consumed_offsets(batch: DataFrame, group_id: str) -> DataFrame:
    """Per topic partition in a batch: the next offset to consume (last offset + 1)."""
    return (batch.groupBy("topic", "partition")
                 .agg((F.max("offset") + F.lit(1)).alias("next_offset"))
                 .select(F.lit(group_id).alias("group_id"), "topic", "partition", "next_offset"))


class _OffsetsFolder(sinks.BatchFolder):
    """Consumed offsets per batch; also committed to the source's consumer group on a broker."""

    def __init__(self, path: str, source: topics.TopicSpec | None):
        super().__init__(path)
        self.source = source

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, batch_id)
        if self.source is not None and self.source.servers:
            rows = self.read_batch(df.sparkSession, batch_id)
            topics.commit_group_offsets(self.source, rows)

    def read_batch(self, spark: SparkSession, batch_id: int) -> list[tuple[str, int, int]]:
        written = spark.read.parquet(f"{self.path}/{sinks.BATCH_COLUMN}={batch_id}")
        return [(r.topic, r.partition, r.next_offset) for r in written.collect()]


class _TopicFolder(sinks.BatchFolder):
    """Publishes a batch to a topic; folder topics get idempotent per-batch folders."""

    def __init__(self, spec: topics.TopicSpec):
        super().__init__(spec.folder or "")
        self.spec = spec

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.spec.servers:
            topics.publish(df, self.spec)
        else:
            super().write(df, batch_id)


def ingest_records(stream: DataFrame, table: str, dead_letters: str, checkpoint: str,
                   interval: str | None = None) -> StreamingQuery:
    """Decoded records, each (topic, partition, offset) once, into ``table``; dead letters aside."""
    handle = sinks.fan_out([
        (sinks.BatchFolder(table), lambda b: b.where(F.col("_f.reason").isNull()).select(
            "partition", "offset", "timestamp", F.col("_f.a_text").alias("a"), F.col("_f.b_int").alias("b"))),
        (sinks.BatchFolder(dead_letters), lambda b: b.where(is_dead_letter()).select(*dead_letter_columns())),
    ], prepare=decode_records)
    handle = once_per_record(handle, f"{checkpoint}/seen_offsets")
    return sinks.start(stream.writeStream.foreachBatch(handle), checkpoint, interval)


def keep_current_records(stream: DataFrame, table: sinks.CurrentTable, dead_letters: str, checkpoint: str,
                         interval: str | None = None) -> StreamingQuery:
    """Keep each (partition, key)'s record with the highest offset in ``table`` (see ``CURRENT_RECORDS``).

    A NULL value deletes its key; the deletion stays in the table, marked, so
    that a record with a lower offset cannot bring the key back later.
    Undecodable values go to ``dead_letters`` and change nothing.
    """
    dead = sinks.BatchFolder(dead_letters)

    def latest(rows: DataFrame) -> DataFrame:
        record = F.max_by(F.struct("offset", "timestamp", "a", "b", "deleted"), "offset").alias("record")
        return rows.groupBy("partition", "key").agg(record).select("partition", "key", "record.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch)
        dead.write(decoded.where(is_dead_letter()).select(*dead_letter_columns()), batch_id)
        rows = decoded.where(F.col("key").isNotNull() & ~F.coalesce(is_dead_letter(), F.lit(False))).select(
            "partition", "key", "offset", "timestamp", F.col("_f.a_text").alias("a"), F.col("_f.b_int").alias("b"),
            F.col("value").isNull().alias("deleted"))
        table.merge(latest(rows), ["partition", "key"], batch_id, latest)

    return sinks.start(stream.writeStream.foreachBatch(handle), checkpoint, interval)


CURRENT_RECORDS = ("partition INT, key BINARY, offset BIGINT, timestamp TIMESTAMP_NTZ, a STRING, b INT, "
                   "deleted BOOLEAN")


# ---------------------------------------------------------------- orders

def hourly_revenue(stream: DataFrame, table: sinks.CurrentTable, checkpoint: str,
                   interval: str | None = None) -> StreamingQuery:
    """Keep orders and revenue per hour of order_time in ``table`` (hour, orders, revenue).

    Copies of an order count once.  There is no watermark: an order corrects
    its own hour however late it arrives.
    """
    sinks.prefer_rocksdb_state(stream.sparkSession)
    time = F.col("order_time")
    hour = F.make_timestamp_ntz(F.year(time), F.month(time), F.dayofmonth(time), F.hour(time), F.lit(0), F.lit(0))

    def per_hour(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hour").agg(F.sum("orders").alias("orders"),
                                        F.sum("revenue").cast("decimal(38,2)").alias("revenue"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(time.isNotNull()).select(hour.alias("hour"), F.lit(1).cast("long").alias("orders"),
                                                    F.col("price").cast("decimal(38,2)").alias("revenue"))
        table.merge(per_hour(rows), ["hour"], batch_id, per_hour)

    return sinks.start(stream.dropDuplicates(["order_number"]).writeStream.foreachBatch(handle), checkpoint, interval)


# ---------------------------------------------------------------- sessions

SESSIONS = "key BINARY, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, records BIGINT"


def joined_sessions(ranges: DataFrame, *keys: str, pause: str = "30 minutes") -> DataFrame:
    """Sessions of each key, those that follow one another within ``pause`` made one."""
    earlier = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reach = F.max("session_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("session_start") > reach + F.expr(f"INTERVAL {pause}"), F.lit(True)).cast("int")
    return (ranges.withColumn("_new", new)
                  .withColumn("_session", F.sum("_new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
                  .groupBy(*keys, "_session")
                  .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                       F.sum("records").alias("records")).drop("_session"))


def keep_sessions(stream: DataFrame, table: sinks.CurrentTable, checkpoint: str, pause: str = "30 minutes",
                  interval: str | None = None) -> StreamingQuery:
    """Keep each message key's sessions in ``table`` (see ``SESSIONS``), split at silences longer than ``pause``.

    A late record may extend a session, join two or make one of its own,
    however late it comes.  Redelivered records count once.  A batch's records
    become sessions per key and hour first, so that a busy key is spread over
    many tasks and only its sessions meet in one.
    """
    def handle(batch: DataFrame, batch_id: int, finish: Callable[[DataFrame], None]) -> None:
        time = F.col("timestamp")
        batch = batch.select("topic", "partition", "offset", "key", "timestamp").persist()  # read once for both uses
        moments = (batch.where(F.col("key").isNotNull()).groupBy("key", time.alias("session_start"))
                        .agg(F.count(F.lit(1)).alias("records")).withColumn("session_end", F.col("session_start"))
                        .withColumn("_day", F.to_date("session_start")).withColumn("_hour", F.hour("session_start")))
        per_hour = joined_sessions(moments, "key", "_day", "_hour", pause=pause).drop("_day", "_hour")
        try:
            table.merge(per_hour, ["key"], batch_id, lambda rows: joined_sessions(rows, "key", pause=pause))
            finish(batch)
        finally:
            batch.unpersist()

    handle = once_per_record(handle, f"{checkpoint}/seen_offsets")
    return sinks.start(stream.writeStream.foreachBatch(handle), checkpoint, interval)
