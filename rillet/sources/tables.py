"""Named tables in the session catalog: declare, copy a layout, insert by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .files import as_schema


def declare_table(spark: SparkSession, name: str, schema, fmt: str, path: str,
                  options: dict | None = None) -> DataFrame:
    """Give external files a name, a schema and reader options; return a scan by name.

    The table is external: dropping it later leaves the files alone.
    """
    spark.catalog.createTable(name, path=path, source=fmt, schema=as_schema(schema), **(options or {}))
    return spark.table(name)


def create_like(spark: SparkSession, name: str, like, fmt: str, path: str) -> DataFrame:
    """Create ``name`` with the columns of ``like`` (a table name or DataFrame) only.

    Column names, order, types, nesting and nullability are copied; none of
    the source's format, path or options are.
    """
    schema = spark.table(like).schema if isinstance(like, str) else like.schema
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema)
    return spark.table(name)


def insert_by_position(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Append ``df``'s rows to ``table`` binding columns by position, not by name."""
    df.write.insertInto(table, overwrite=overwrite)
