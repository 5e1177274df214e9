"""Making this package importable inside Python workers.

Python UDFs defined in this package are pickled by reference, so every
Python worker must be able to ``import rillet``.  On clusters where the
package is installed on all nodes nothing is needed; otherwise
``ensure_shipped`` zips the package once per SparkContext and adds it with
``addPyFile``, which puts it on every worker's ``sys.path``.
"""

from __future__ import annotations

import os
import uuid
import zipfile

from pyspark.sql import SparkSession

from .workspace import shared_dir

_SHIPPED: set[str] = set()


def _package_root() -> str:
    return os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _zip_folder(spark: SparkSession) -> str | None:
    """A fresh folder for the archive inside the shared folder, when that is a local path.

    With remote shared storage (HDFS, object stores) the package is expected
    to be installed on the cluster's nodes, and nothing is shipped.
    """
    try:
        base = shared_dir(spark)
    except RuntimeError:
        return None
    if not (base.startswith("/") or base.startswith("file:")):
        return None
    folder = os.path.join(base.removeprefix("file:"), "rillet", "_pyfiles", uuid.uuid4().hex)
    os.makedirs(folder, exist_ok=True)
    return folder


def build_archive(folder: str) -> str:
    root = _package_root()
    target = os.path.join(folder, "rillet.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, names in os.walk(os.path.join(root, "rillet")):
            for n in sorted(names):
                if n.endswith(".py"):
                    full = os.path.join(base, n)
                    zf.write(full, os.path.relpath(full, root))
    return target


def ensure_shipped(spark: SparkSession | None = None) -> None:
    """Add this package to the Python path of the session's workers, once per context."""
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect sessions ship dependencies with SparkSession.addArtifacts.
        return
    if sc.applicationId in _SHIPPED:
        return
    folder = _zip_folder(spark)
    if folder is not None:
        sc.addPyFile(build_archive(folder))
    _SHIPPED.add(sc.applicationId)
