"""Idempotent micro-batch sinks and the tables they build.

``foreachBatch`` runs a micro-batch again after a failure or restart with
the same batch id and the same input offsets.  Writing each batch into its
own ``batch_id=<n>`` folder with overwrite makes that replay harmless: the
folder is replaced, never appended to twice, so each input row lands
exactly once.  A sink folder is then an ordinary partitioned table.

Changelog sinks store upserts (new values for keys) batch by batch; the
current table is the latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


@dataclass
class BatchFolder:
    """A table written one micro-batch per sub-folder."""

    path: str
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.write.mode("overwrite").format(self.fmt).options(**self.options)
           .save(f"{self.path}/{BATCH_COLUMN}={batch_id}"))

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """All committed batches; ``schema`` excludes the batch column."""
        reader = spark.read.format(self.fmt).options(**self.options)
        if self.fmt != "text":
            reader = reader.schema(schema)
        return reader.load(self.path)


@dataclass
class CurrentTable:
    """A table that a stream keeps up to date, a batch rewriting only the parts it touches.

    Rows are dealt into ``parts`` by a hash of their keys, so a part should fit
    one task.  Each part has two folders that take turns: a batch reads the one
    and overwrites the other.  A small list, itself in two folders by turns,
    says which one holds each part, so a replayed batch starts from the same
    rows as at first.
    """

    path: str
    schema: str
    parts: int = 32

    def _turns(self, spark: SparkSession, batch_id: int) -> dict[int, int]:
        """The folder in use per part, as the batch before ``batch_id`` left them; at most ``parts`` rows."""
        if batch_id == 0:
            return {}
        listed = spark.read.schema(f"part INT, turn INT, {BATCH_COLUMN} BIGINT").parquet(
            f"{self.path}/turns/after={(batch_id - 1) % 2}")
        return {row["part"]: row["turn"] for row in listed.collect()}

    def _rows(self, spark: SparkSession, turns: dict[int, int]) -> DataFrame:
        folders = [f"{self.path}/rows/part={part}/turn={turn}" for part, turn in sorted(turns.items())]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table as the batch before ``batch_id`` left it."""
        return self._rows(spark, self._turns(spark, batch_id))

    def merge(self, rows: DataFrame, keys: Sequence[str], batch_id: int,
              combine: Callable[[DataFrame], DataFrame]) -> None:
        """Bring ``rows`` in: ``combine`` gets them with the table's rows of the same parts and returns what stays.

        It must treat keys apart from one another and keep at least one row of each.
        """
        spark = rows.sparkSession
        part = F.pmod(F.xxhash64(*keys), F.lit(self.parts)).cast("int")
        before = self._turns(spark, batch_id)
        rows = rows.persist()  # as large as a batch at most
        try:
            touched = [row["part"] for row in rows.select(part.alias("part")).distinct().collect()]
            after = before | {n: 1 - before.get(n, 1) for n in touched}
            if touched:
                known = self._rows(spark, {n: before[n] for n in touched if n in before})
                turn = F.element_at(F.create_map(*[F.lit(v) for n in touched for v in (n, after[n])]), F.col("part"))
                (combine(rows.unionByName(known)).withColumn("part", part).withColumn("turn", turn).repartition("part")
                    .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "turn")
                    .parquet(f"{self.path}/rows"))
        finally:
            rows.unpersist()
        listed = spark.createDataFrame([(*item, batch_id) for item in after.items()],
                                       f"part INT, turn INT, {BATCH_COLUMN} BIGINT")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/turns/after={batch_id % 2}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as the last batch left it."""
        listed = spark.read.schema(f"part INT, turn INT, {BATCH_COLUMN} BIGINT").parquet(f"{self.path}/turns").collect()
        last = max((row[BATCH_COLUMN] for row in listed), default=None)
        return self._rows(spark, {row["part"]: row["turn"] for row in listed if row[BATCH_COLUMN] == last})


def text_folder(path: str) -> BatchFolder:
    return BatchFolder(path, "text")


def fan_out(outputs: Sequence[tuple[BatchFolder, Callable[[DataFrame], DataFrame]]],
            prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function writing one micro-batch to several folders.

    ``prepare`` runs once per batch and its result is cached while each
    output's projection is written, so the source is read once per batch.
    The sources' limit per trigger bounds what is cached.  The function's
    ``finish`` gets the same cached rows after the last output.
    """

    def handle(batch: DataFrame, batch_id: int, finish: Callable[[DataFrame], None] | None = None) -> None:
        ready = prepare(batch) if prepare else batch
        shared = len(outputs) > 1 or finish
        if shared:
            ready = ready.persist()
        try:
            for folder, project in outputs:
                folder.write(project(ready), batch_id)
            if finish:
                finish(ready)
        finally:
            if shared:
                ready.unpersist()

    return handle


def latest_by_key(changelog: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current table of a changelog: per key, the values from its highest batch id.

    NULL keys form one group; a key appears at most once per batch.
    ``max_by`` runs with partial aggregation in a fixed-size buffer, so a key
    updated in every batch costs one partial record per task.
    """
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH_COLUMN)).alias("_l")
    return changelog.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_l.{v}").alias(v) for v in values])


def run_until_caught_up(writer, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Start with an available-now trigger (all input so far, then stop) and wait."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    return query


def start(writer, checkpoint: str, interval: str | None, name: str | None = None) -> StreamingQuery:
    """Start a long-running query with a processing-time trigger, or catch up once."""
    if interval is None:
        return run_until_caught_up(writer, checkpoint, name)
    w = writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval)
    if name:
        w = w.queryName(name)
    return w.start()


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, spilling) unless a provider is set.

    Memory-backed state must hold every key on the executor heap; for
    de-duplication by record id or counts over an open vocabulary the key
    set keeps growing, so a disk-backed store is the scalable default.
    """
    conf = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(conf, None)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if current in (None, "", default):
        spark.conf.set(conf, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
