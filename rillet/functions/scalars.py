"""Scalar column functions: exact integer widening, decimal text, print lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add_widened(a, b) -> Column:
    """``a + b`` for 32-bit inputs as an exact 64-bit sum; NULL if either is NULL.

    Both sides are widened before adding, so the sum can neither wrap nor
    raise at the 32-bit limits (2147483647 + 1 = 2147483648).
    """
    return _col(a).cast("long") + _col(b).cast("long")


def decimal_text(c) -> Column:
    """Decimal text of an integer column: digits with a leading '-' for negatives."""
    return _col(c).cast("string")


def print_line(*cols, kind: str = "+I") -> Column:
    """Render a row as ``+I(v1,v2,...)``: values as text, NULL as ``null``, no quoting.

    This is the changelog print format (``+I`` marks an inserted row); it is
    meant for human-readable sinks, so values are written as they are, even
    when they hold commas or newlines.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit(f"{kind}("), F.concat_ws(",", *parts), F.lit(")"))
