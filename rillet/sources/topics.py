"""Message topics: read records, decode JSON values, encode rows, publish.

Records have the broker's layout: ``key``, ``value`` (bytes), ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``.  With broker
servers given, reading and publishing go through Spark's Kafka connector
(which must be on the classpath).  Without them a topic is a folder of
Parquet files in that same layout - a captured topic that can be replayed
as a stream, and the stand-in sink for tests and offline runs.

Spark tracks consumed offsets in the streaming checkpoint, not in the
consumer group; ``startingOffsets=earliest`` applies only when a query
starts without a checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestampType", T.IntegerType()),
])


@dataclass
class TopicSpec:
    """Where a topic lives: broker servers, or a folder (or path pattern) of captured records."""

    topic: str
    servers: str | None = None
    folder: str | None = None
    group_id: str | None = None
    starting_offsets: str = "earliest"
    options: dict = field(default_factory=dict)

    def kafka_read_options(self) -> dict:
        opts = {"kafka.bootstrap.servers": self.servers, "subscribe": self.topic,
                "startingOffsets": self.starting_offsets}
        if self.group_id:
            opts["kafka.group.id"] = self.group_id
        opts.update(self.options)
        return opts

    def kafka_write_options(self) -> dict:
        opts = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        opts.update(self.options)
        return opts


def read_topic(spark: SparkSession, spec: TopicSpec, streaming: bool = True,
               max_bytes_per_trigger: int = 2 << 30) -> DataFrame:
    """Records of ``spec.topic`` as a stream (or a batch), in the broker's layout."""
    if spec.servers:
        reader = spark.readStream if streaming else spark.read
        records = reader.format("kafka").options(**spec.kafka_read_options()).load()
        # Same layout as captured records: the broker's timestamp as wall-clock time in the session zone.
        return records.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA.fields])
    if not spec.folder:
        raise ValueError("a topic needs broker servers or a folder of captured records")
    if streaming:
        reader = spark.readStream.schema(RECORD_SCHEMA).option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    else:
        reader = spark.read.schema(RECORD_SCHEMA)
    records = reader.parquet(spec.folder)
    return records.where(F.col("topic") == F.lit(spec.topic))


def encode_json(*cols, timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """One JSON object per row; NULL fields are written as explicit nulls.

    Decimals are written as exact JSON numbers and timestamps as text in
    ``timestamp_format``.
    """
    opts = {"ignoreNullFields": "false", "timestampFormat": timestamp_format,
            "timestampNTZFormat": timestamp_format}
    return F.to_json(F.struct(*cols), opts)


def publish(df: DataFrame, spec: TopicSpec) -> None:
    """Append a batch of messages (``value``, optional ``key`` and ``headers``) to the topic."""
    cols = [c for c in ("key", "value", "headers") if c in df.columns]
    out = df.select(*cols)
    if spec.servers:
        out.write.format("kafka").options(**spec.kafka_write_options()).save()
        return
    if not spec.folder:
        raise ValueError("a topic needs broker servers or a folder")
    record = out.select(
        (F.col("key").cast("binary") if "key" in cols else F.lit(None).cast("binary")).alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(spec.topic).alias("topic"))
    record.write.mode("append").parquet(spec.folder)


def read_published(spark: SparkSession, spec: TopicSpec) -> DataFrame:
    """Messages published to a folder topic, values as text."""
    schema = "key binary, value binary, topic string"
    return (spark.read.schema(schema).parquet(spec.folder)
                 .select(F.col("key"), F.col("value").cast("string").alias("value")))


def commit_group_offsets(spec: TopicSpec, offsets: list[tuple[str, int, int]]) -> bool:
    """Commit ``(topic, partition, next_offset)`` for ``spec.group_id`` on the broker.

    Spark itself never commits to a consumer group; this lets outside tools
    that watch the group see the job's progress.  It needs the servers and
    a Kafka client library on the driver (``confluent_kafka`` or
    ``kafka-python``) and fails without one.  Returns False when there is
    nothing to commit.  ``offsets`` is one row per topic partition.
    """
    if not (spec.servers and spec.group_id and offsets):
        return False
    try:
        from confluent_kafka import Consumer, TopicPartition

        consumer = Consumer({"bootstrap.servers": spec.servers, "group.id": spec.group_id,
                             "enable.auto.commit": False})
        try:
            consumer.commit(offsets=[TopicPartition(t, p, o) for t, p, o in offsets], asynchronous=False)
        finally:
            consumer.close()
        return True
    except ImportError:
        pass
    try:
        from kafka import KafkaConsumer, TopicPartition
        from kafka.structs import OffsetAndMetadata

        consumer = KafkaConsumer(bootstrap_servers=spec.servers, group_id=spec.group_id,
                                 enable_auto_commit=False)
        try:
            consumer.commit({TopicPartition(t, p): OffsetAndMetadata(o, "") for t, p, o in offsets})
        finally:
            consumer.close()
        return True
    except ImportError as missing:
        raise RuntimeError("committing group offsets needs confluent_kafka or kafka-python on the driver") from missing
