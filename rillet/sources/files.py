"""Typed file tables: headerless CSV and JSON lines, read by declared schema.

Schemas are always declared, never inferred.  CSV fields bind by position,
JSON fields by name.

The CSV dialect is RFC 4180: fields holding the delimiter, quotes or line
breaks are quoted, quotes are doubled, and surrounding spaces are kept
exactly (Spark trims them by default when writing).  Readers parse
multi-line records.  NULL is written as an empty unquoted field and the
empty text as ``""``, so the two stay distinct through a round trip.  A
table with a single column needs a visible NULL marker instead, because an
all-NULL one-column row would be an empty line, which CSV readers skip;
``absent_marker`` picks a marker that the data itself never contains.

Strict reads (``mode=FAILFAST``) fail on a line with too many or too few
fields or a value that does not fit its declared type.  They do so whichever
columns a query uses, even for a bare ``count()``; the price is that every
column is parsed.  ``strict=False`` lets Spark leave out unused columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark turns an unquoted empty field into its ``nullValue`` setting before
# comparing with it; when NULL is written as the empty field, reading with
# this sentinel as ``nullValue`` keeps ``""`` (quoted) as the empty text.
_EMPTY_FIELD_SENTINEL = "\u0000rillet-null\u0000"

NULL_MARKER = "\\N"


def csv_write_options(null_text: str = "") -> dict:
    return {
        "header": "false",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": null_text,
        "emptyValue": '""',
        "lineSep": "\n",
    }


def csv_read_options(null_text: str = "", strict: bool = True, multi_line: bool = True) -> dict:
    return {
        "header": "false",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": null_text if null_text else _EMPTY_FIELD_SENTINEL,
        "emptyValue": "",
        "multiLine": str(multi_line).lower(),
        "lineSep": "\n",
        "mode": "FAILFAST" if strict else "PERMISSIVE",
        "enforceSchema": "true",
    }


def as_schema(schema) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T.StructType.fromDDL(schema)


def _every_column(df: DataFrame) -> DataFrame:
    """``df``, planned so that its scan parses and so validates every column: all rows pass the filter."""
    values = [df[f"`{f.name}`"] if isinstance(f.dataType, (T.NumericType, T.StringType))
              else df[f"`{f.name}`"].cast("string") for f in df.schema]  # maps have no hash
    return df.where(F.hash(*values) >= -2**31)


def read_csv(spark: SparkSession, schema, path: str, null_text: str = "", strict: bool = True,
             multi_line: bool | None = None) -> DataFrame:
    """Headerless CSV bound by position to ``schema``.

    With ``multi_line`` values may hold line breaks, and each file is read by
    one task; without it large files are split.  By default it is on when the
    schema has text columns.
    """
    schema = as_schema(schema)
    if multi_line is None:
        multi_line = any(isinstance(f.dataType, T.StringType) for f in schema.fields)
    rows = spark.read.schema(schema).options(**csv_read_options(null_text, strict, multi_line)).csv(path)
    return _every_column(rows) if strict else rows


def write_csv(df: DataFrame, path: str, null_text: str = "", mode: str = "errorifexists") -> None:
    """Headerless CSV in the dialect that ``read_csv`` reads back losslessly."""
    df.write.mode(mode).options(**csv_write_options(null_text)).csv(path)


def absent_marker(df: DataFrame, cols: Sequence[str]) -> str:
    """A NULL marker that no value of ``cols`` equals: the shortest unused run of ``\\N``.

    One aggregate over the data; only a number comes back to the driver.
    """
    texts = [F.col(c).cast("string") for c in cols]
    runs = [F.max(F.when(F.regexp_like(t, F.lit(r"\A(\\N)+\z")), F.length(t))) for t in texts]
    longest = max((n for n in df.agg(*runs).first() if n), default=0)
    return NULL_MARKER * (longest // len(NULL_MARKER) + 1)


def json_read_options(strict: bool = True) -> dict:
    return {
        "mode": "FAILFAST" if strict else "PERMISSIVE",
        "allowSingleQuotes": "false",
        "allowNumericLeadingZeros": "false",
        "allowNonNumericNumbers": "false",
        "multiLine": "false",
    }


def read_json_lines(spark: SparkSession, schema, path: str, strict: bool = True) -> DataFrame:
    """JSON lines bound by field name; a string field keeps embedded JSON as text."""
    rows = spark.read.schema(as_schema(schema)).options(**json_read_options(strict)).json(path)
    return _every_column(rows) if strict else rows


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line; NULL fields are written as explicit nulls."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
