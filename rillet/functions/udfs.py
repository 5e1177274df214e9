"""Running users' own Python functions over distributed tables.

Built-in column functions stay on the JVM and are always preferred; these
helpers exist for logic users bring themselves:

* ``scalar``      - a typed row-at-a-time function, executed with Arrow
                    batches; exceptions are captured per row so bad rows can
                    be quarantined instead of failing the job.
* ``vectorized``  - a function over pandas Series batches (a pandas UDF).
* ``register``    - makes a function callable from SQL; SQL function names
                    are case-insensitive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..runtime import ensure_shipped


def _as_type(t) -> T.DataType:
    if isinstance(t, T.DataType):
        return t
    return T._parse_datatype_string(t)


def scalar(f: Callable, return_type, capture_errors: bool = True):
    """Wrap ``f`` as an Arrow-batched row UDF.

    With ``capture_errors`` the UDF returns ``struct<value, error>``: the
    result, or NULL and the exception text for rows where ``f`` raised.
    """
    ensure_shipped()
    rtype = _as_type(return_type)
    if not capture_errors:
        return F.udf(f, rtype, useArrow=True)
    out = T.StructType([T.StructField("value", rtype), T.StructField("error", T.StringType())])

    def guarded(*args):
        try:
            return (f(*args), None)
        except Exception as exc:
            return (None, f"{type(exc).__name__}: {exc}")

    guarded.__name__ = getattr(f, "__name__", "user_function")
    return F.udf(guarded, out, useArrow=True)


def vectorized(f: Callable, return_type):
    """Wrap ``f(series, ...) -> series`` as a pandas UDF over Arrow batches."""
    ensure_shipped()
    return F.pandas_udf(f, _as_type(return_type))


def register(spark: SparkSession, name: str, udf) -> None:
    """Register ``udf`` under ``name`` for SQL (any letter case calls it)."""
    spark.udf.register(name, udf)

