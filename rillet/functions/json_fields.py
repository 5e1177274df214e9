"""Strict validation of JSON text and extraction of top-level object fields.

Payload columns hold JSON text that must be a JSON object under RFC 8259
(no single quotes, unquoted keys, leading zeros, NaN, raw control
characters, truncation or trailing text).  ``with_object_fields`` validates the
text and pulls chosen top-level keys out of it, telling a JSON null apart
from an absent key, which ``from_json`` and ``get_json_object`` cannot.

Most rows take a JVM-only path through the strict Variant parser.  The rest
(repeated keys when the parser rejects them, non-objects, malformed text, and
requested values that are fractions, arrays or objects, whose Variant text
would differ from their JSON spelling) are handed to an Arrow-batched pandas
UDF running Python's strict ``json`` parser.  Only those rows carry text into
Python; all other rows pass a NULL.

For each requested key the result struct holds:

* ``<key>_present``  - the key occurs in the object (a JSON null counts),
* ``<key>_null``     - its value is JSON null,
* ``<key>_string``   - its value is a JSON string,
* ``<key>_text``     - a string value as is (unescaped), any other value in
                       compact JSON spelling, NULL for JSON null,
* ``<key>_int``      - the value when it is a JSON integer literal within
                       the 32-bit range, else NULL,

plus ``reason``: NULL for a valid object, otherwise ``null`` (no text),
``empty`` (zero length), ``malformed`` (not valid JSON, blank text
included) or ``not_object`` (valid JSON that is not an object).  With a
repeated key the last occurrence wins.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import ensure_shipped

# Value kinds whose Variant text equals their JSON spelling (absent keys aside).
JVM_TEXT_KINDS = ("STRING", "BIGINT", "BOOLEAN", "VOID")

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1
INT32_TEXT = re.compile(r"-?[0-9]{1,10}")


def _field_names(key: str) -> list[str]:
    return [f"{key}_present", f"{key}_null", f"{key}_string", f"{key}_text", f"{key}_int"]


def fields_schema(keys: Sequence[str]) -> T.StructType:
    fields = [T.StructField("reason", T.StringType())]
    for k in keys:
        p, n, s, t, i = _field_names(k)
        fields += [T.StructField(p, T.BooleanType()), T.StructField(n, T.BooleanType()),
                   T.StructField(s, T.BooleanType()), T.StructField(t, T.StringType()),
                   T.StructField(i, T.IntegerType())]
    return T.StructType(fields)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def utf8_safe(text: str) -> str:
    """``text`` with lone surrogates (from ``\\ud800``-style escapes) replaced by '?'.

    Such strings cannot be encoded as UTF-8; the JVM path turns them into
    '?' as well, so both paths return the same text.
    """
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-8", "replace").decode("utf-8")


class Number(str):
    """A JSON number in its own spelling, so of any length."""


def _decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_constant=_reject_constant, parse_float=Number,
                            parse_int=lambda n: Number("0" if n == "-0" else n))


def _parse_deep(text: str):
    """Parse nesting too deep for the built-in scanner with the library's Python one, whose depth is a setting."""
    decoder, limit = _decoder(), sys.getrecursionlimit()
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    sys.setrecursionlimit(limit + 4 * (text.count("[") + text.count("{")))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(limit)


def parse_json(text: str):
    """Strict parsing of JSON text of any length and depth, keeping the spelling of numbers."""
    try:
        return _decoder().decode(text)
    except RecursionError:
        return _parse_deep(text)


def compact_json(value) -> str:
    """Compact JSON spelling of a value from ``parse_json`` (no spaces, characters and numbers as written)."""
    parts, todo = [], [value]
    while todo:  # a stack of what is still to be written; tuples are finished text
        item = todo.pop()
        if isinstance(item, tuple):
            parts.append(item[0])
        elif isinstance(item, Number):
            parts.append(str(item))
        elif isinstance(item, (dict, list)):
            names = [json.dumps(name, ensure_ascii=False) + ":" for name in item] if isinstance(item, dict) else None
            inner = list(item.values()) if names else item
            todo.append(("}" if isinstance(item, dict) else "]",))
            for n in range(len(inner) - 1, -1, -1):
                todo.append(inner[n])
                todo.append(((("," if n else "") + (names[n] if names else "")),))
            todo.append(("{" if isinstance(item, dict) else "[",))
        else:
            parts.append(json.dumps(item, ensure_ascii=False))
    return utf8_safe("".join(parts))


def value_text(value) -> str:
    """A string as it is, any other value in compact JSON spelling."""
    return utf8_safe(value) if isinstance(value, str) and not isinstance(value, Number) else compact_json(value)


def classify_text(text: str, keys: Sequence[str]) -> tuple:
    """Python twin of the JVM path for one non-empty text: (reason, fields...)."""
    empty = (None,) * (5 * len(keys))
    try:
        value = parse_json(text)
    except ValueError:
        return ("malformed",) + empty
    if not isinstance(value, dict):
        return ("not_object",) + empty
    out: list = [None]
    for k in keys:
        if k not in value:
            out += [False, False, False, None, None]
            continue
        v = value[k]
        number = int(v) if isinstance(v, Number) and INT32_TEXT.fullmatch(v) else None
        out += [True, v is None, isinstance(v, str) and not isinstance(v, Number),
                None if v is None else value_text(v),
                number if number is not None and INT32_MIN <= number <= INT32_MAX else None]
    return tuple(out)


def _python_fields(keys: Sequence[str]):
    ensure_shipped()
    schema = fields_schema(keys)
    names = schema.fieldNames()
    keys = list(keys)

    # Marked nondeterministic only as a plan barrier: it keeps the optimizer
    # from copying this call (and the checks feeding it) into pushed-down
    # filters, which would run the Python fallback twice.
    @F.pandas_udf(schema)
    def strict_json_fields(texts: pd.Series) -> pd.DataFrame:
        rows = [classify_text(t, keys) if isinstance(t, str) else (None,) * len(names) for t in texts]
        frame = pd.DataFrame(rows, columns=names, dtype=object)
        for f in schema.fields:
            if isinstance(f.dataType, T.BooleanType):
                frame[f.name] = frame[f.name].astype("boolean")
            elif isinstance(f.dataType, T.IntegerType):
                frame[f.name] = frame[f.name].astype("Int32")
        return frame

    return strict_json_fields.asNondeterministic()


def _path(key: str) -> str:
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _parsed(df: DataFrame, text: str) -> DataFrame:
    """Add ``_json_v``, the text's value if it is exactly one JSON value, and ``_json_shape``, whether it is an object."""
    # The parser ignores what follows a complete value.  In an array whose second element is the text's
    # own hash, that hash is found in second place only if the text is exactly one value.
    digest = F.md5(F.col(text))
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(',"'), digest, F.lit('"]')))
    staged = df.withColumn("_json_pair", pair)
    staged = staged.withColumn("_json_v", F.when(F.try_variant_get("_json_pair", "$[1]", "string") == digest,
                                                 F.try_variant_get("_json_pair", "$[0]", "variant")))
    return staged.withColumn("_json_shape", F.startswith(F.schema_of_variant("_json_v"), F.lit("OBJECT")))


def with_object_fields(df: DataFrame, text: str, keys: Sequence[str], out: str = "_f") -> DataFrame:
    """Add ``out``: validation of JSON object text in ``text`` plus top-level ``keys``.

    The work is split over successive projections (parse, shape check,
    per-key values, Python fallback, final struct) so that each expensive
    expression is evaluated once per row; Catalyst does not merge a
    projection into the next when that would repeat a non-trivial
    expression.
    """
    t = F.col(text)
    cols = df.columns
    staged = _parsed(df, text)
    for i, k in enumerate(keys):
        staged = staged.withColumn(f"_json_k{i}", F.try_variant_get(F.col("_json_v"), _path(k), "variant"))
    for i, _k in enumerate(keys):
        staged = staged.withColumn(f"_json_t{i}", F.schema_of_variant(F.col(f"_json_k{i}")))
    # The Variant form normalises numbers with a fraction or exponent and sorts
    # object keys, so such values take the exact path to keep their JSON spelling.
    plain = F.col("_json_shape")
    for i, _k in enumerate(keys):
        kind = F.col(f"_json_t{i}")
        plain = plain & (kind.isNull() | kind.isin(*JVM_TEXT_KINDS))
    staged = staged.withColumn("_json_fast", F.coalesce(plain, F.lit(False)))
    needs_python = t.isNotNull() & (F.length(t) > 0) & ~F.col("_json_fast")
    staged = staged.withColumn("_json_slow", _python_fields(keys)(F.when(needs_python, t)))

    fast, slow = F.col("_json_fast"), F.col("_json_slow")
    reason = (F.when(t.isNull(), F.lit("null"))
                .when(F.length(t) == 0, F.lit("empty"))
                .when(fast, F.lit(None).cast("string"))
                .otherwise(slow["reason"]))
    parts = [reason.alias("reason")]
    for i, k in enumerate(keys):
        value = F.col(f"_json_k{i}")
        kind = F.col(f"_json_t{i}")
        jvm = [value.isNotNull(),
               F.coalesce(F.is_variant_null(value), F.lit(False)),
               F.coalesce(kind == F.lit("STRING"), F.lit(False)),
               value.cast("string"),
               F.when(kind == F.lit("BIGINT"), F.try_variant_get(value, "$", "int"))]
        for name, expr in zip(_field_names(k), jvm):
            parts.append(F.when(fast, expr).otherwise(slow[name]).alias(name))
    return staged.select(*[F.col(c) for c in cols], F.struct(*parts).alias(out))


def with_binary_object_fields(df: DataFrame, value: str, keys: Sequence[str], out: str = "_f") -> DataFrame:
    """``with_object_fields`` for message bytes, adding the reason ``not_utf8``.

    Zero bytes are ``empty``; bytes that are not valid UTF-8 are
    ``not_utf8``; the rest is validated as JSON text.
    """
    v = F.col(value)
    staged = df.withColumn("_json_text", F.when(F.is_valid_utf8(v.cast("string")), v.cast("string")))
    staged = with_object_fields(staged, "_json_text", keys, "_json_inner")
    inner = F.col("_json_inner")
    reason = (F.when(v.isNull(), F.lit("null"))
                .when(F.length(v) == 0, F.lit("empty"))
                .when(F.col("_json_text").isNull(), F.lit("not_utf8"))
                .otherwise(inner["reason"]))
    names = fields_schema(keys).fieldNames()[1:]
    return staged.select(*[F.col(c) for c in df.columns],
                         F.struct(reason.alias("reason"), *[inner[n].alias(n) for n in names]).alias(out))


FIELD_TYPES = "array<struct<field: string, type: string>>"


def field_types(text: str) -> list[tuple[str, str]] | None:
    """Top-level fields of a JSON object with their types; None for any other text."""
    try:
        value = parse_json(text)
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    kinds = {Number: "number", str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object"}
    return list({utf8_safe(name): (utf8_safe(name), kinds[type(v)]) for name, v in value.items()}.values())


def _variant_type(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string")
             .when(kind == "BOOLEAN", "boolean").when(F.startswith(kind, F.lit("ARRAY")), "array")
             .when(F.startswith(kind, F.lit("OBJECT")), "object").otherwise("number"))


def with_field_types(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: every top-level field of the JSON object in ``text`` with its type, NULL if it is no object.

    Types are string, number, boolean, null, array and object.  A repeated
    field counts once, with its last value.  Objects are read on the JVM; only
    text that its parser rejects goes to Python.
    """
    ensure_shipped()

    @F.pandas_udf(FIELD_TYPES)
    def python_types(texts: pd.Series) -> pd.Series:
        return pd.Series([field_types(t) if isinstance(t, str) else None for t in texts], dtype=object)

    staged = _parsed(df, text).withColumn(
        "_json_object", F.when(F.col("_json_shape"), F.col("_json_v").cast("map<string,variant>")))
    rest = F.when(F.col("_json_v").isNull() & (F.length(text) > 0), F.col(text))
    staged = staged.withColumn("_json_slow", python_types.asNondeterministic()(rest))
    fast = F.transform(F.map_entries("_json_object"),
                       lambda field: F.struct(field["key"].alias("field"), _variant_type(field["value"]).alias("type")))
    return staged.select(*[F.col(c) for c in df.columns], F.coalesce(fast, F.col("_json_slow")).alias(out))
