"""Attribute maps built from JSON payload text.

``attribute_map`` turns a payload into ``map<string,string>`` holding only
the requested keys that are present.  Each key says how a JSON null is
rendered: as NULL (``null_text=None``) or as a fixed text, e.g. ``'None'``
for payloads whose consumers treat a present-but-null id as a value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .json_fields import with_object_fields


def attribute_value(fields: Column, key: str, null_text: str | None = None) -> Column:
    """One attribute's map value from a ``with_object_fields`` struct."""
    text = fields[f"{key}_text"]
    if null_text is None:
        return text
    return F.when(fields[f"{key}_null"], F.lit(null_text)).otherwise(text)


def attribute_map(fields: Column, keys: Mapping[str, str | None]) -> Column:
    """``map<string,string>`` of the present keys among ``keys`` (key -> null_text).

    Built with ``map_concat`` of one-entry maps, which stays inside
    generated code (no lambda functions).
    """
    empty = F.create_map().cast("map<string,string>")
    parts = [F.when(fields[f"{k}_present"], F.create_map(F.lit(k), attribute_value(fields, k, nt)))
              .otherwise(empty) for k, nt in keys.items()]
    return F.map_concat(*parts) if len(parts) > 1 else parts[0]


def with_payload_fields(df: DataFrame, text: str, keys, out: str = "_f") -> DataFrame:
    """Shorthand for ``with_object_fields`` over payload text."""
    return with_object_fields(df, text, list(keys), out)
