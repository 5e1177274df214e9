"""Seeded synthetic tables and streams.

Every value is a pure function of (seed, field path, row id): a 64-bit
``xxhash64`` of the three, shaped to the field's type.  Rows are therefore
identical for any partitioning, any number of executors and any rerun with
the same seed, and generation is embarrassingly parallel
(``spark.range`` splits the id space across tasks).

``sequences`` turns chosen top-level fields into ``start + row id``
(counters such as order numbers), and timestamps are whole milliseconds
from ``base_time`` within ``time_span_ms``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .files import as_schema

DEFAULT_BASE_TIME = "2026-03-02 00:00:00"
DEFAULT_TIME_SPAN_MS = 14 * 24 * 3600 * 1000


def _hash(seed: int, path: str, row_id: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(path), row_id)


def _value(dtype: T.DataType, path: str, row_id: Column, seed: int, base_time: str, span_ms: int) -> Column:
    h = _hash(seed, path, row_id)
    if isinstance(dtype, T.StructType):
        return F.struct(*[_value(f.dataType, f"{path}.{f.name}", row_id, seed, base_time, span_ms).alias(f.name)
                          for f in dtype.fields])
    if isinstance(dtype, T.LongType):
        return h
    if isinstance(dtype, T.IntegerType):
        return F.shiftright(h, 32).cast("int")
    if isinstance(dtype, T.ShortType):
        return F.shiftright(h, 48).cast("short")
    if isinstance(dtype, T.ByteType):
        return F.shiftright(h, 56).cast("byte")
    if isinstance(dtype, T.BooleanType):
        return F.pmod(h, F.lit(2)) == F.lit(0)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        unit = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))
        return unit.cast(dtype)
    if isinstance(dtype, T.DecimalType):
        digits = min(dtype.precision, 18)
        unscaled = F.pmod(h, F.lit(10 ** digits)).cast("decimal(38,0)")
        return (unscaled / F.lit(10 ** dtype.scale).cast("decimal(38,0)")).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(path), row_id.cast("string")))
    if isinstance(dtype, T.BinaryType):
        return F.unhex(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(path), row_id.cast("string"))))
    if isinstance(dtype, T.TimestampNTZType):
        offset = F.pmod(h, F.lit(span_ms))
        return F.timestamp_add("MILLISECOND", offset, F.lit(base_time).cast("timestamp_ntz"))
    if isinstance(dtype, T.TimestampType):
        offset = F.pmod(h, F.lit(span_ms))
        return F.timestamp_add("MILLISECOND", offset, F.lit(base_time).cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.date_add(F.lit(base_time[:10]).cast("date"), F.pmod(h, F.lit(span_ms // 86_400_000 or 1)).cast("int"))
    raise TypeError(f"cannot generate values of type {dtype.simpleString()} ({path})")


def rows_for(schema, row_id: Column, seed: int = 42, sequences: dict[str, int] | None = None,
             base_time: str = DEFAULT_BASE_TIME, time_span_ms: int = DEFAULT_TIME_SPAN_MS) -> list[Column]:
    """One column expression per field of ``schema`` for the row ``row_id``."""
    sequences = sequences or {}
    out = []
    for f in as_schema(schema).fields:
        if f.name in sequences:
            expr = (row_id + F.lit(sequences[f.name])).cast(f.dataType)
        else:
            expr = _value(f.dataType, f.name, row_id, seed, base_time, time_span_ms)
        out.append(expr.alias(f.name))
    return out


def generate(spark: SparkSession, schema, rows: int, seed: int = 42, sequences: dict[str, int] | None = None,
             partitions: int | None = None, **time_options) -> DataFrame:
    """``rows`` synthetic rows of ``schema``, the same for any partitioning."""
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(0, rows)
    return ids.select(*rows_for(schema, F.col("id"), seed, sequences, **time_options))


def generate_like(spark: SparkSession, table: DataFrame, seed: int = 42, sequences: dict[str, int] | None = None,
                  **time_options) -> DataFrame:
    """A synthetic stand-in for ``table``: same columns and types, same row count."""
    return generate(spark, table.schema, table.count(), seed, sequences, **time_options)


def generate_stream(spark: SparkSession, schema, rows_per_second: int | None = None, seed: int = 42,
                    rows_per_batch: int | None = None, sequences: dict[str, int] | None = None,
                    **time_options) -> DataFrame:
    """Endless synthetic rows: ``rows_per_second`` in real time, or ``rows_per_batch`` per micro-batch.

    The rate sources number rows 0, 1, 2...; values are derived from that
    number exactly as in ``generate``, so a stream's first n rows equal the
    table ``generate(n)``.
    """
    if rows_per_batch is not None:
        src = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch)).load()
    else:
        src = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second or 1)).load()
    return src.select(*rows_for(schema, F.col("value"), seed, sequences, **time_options))
