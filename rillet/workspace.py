"""Where jobs keep the files they produce: checkpoints, sinks and staged tables.

Streaming checkpoints, file sinks and materialised intermediate tables must
live on storage that every executor and the driver can reach, so the
location is taken from the session's ``spark.checkpoint.dir`` (the cluster's
shared folder).  Each job run gets its own fresh sub-folder, so concurrent
or repeated runs never overwrite each other and no cleanup of foreign paths
is ever needed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, or fail loudly.

    The setting is read from the session; it is never invented here, since a
    machine-local folder would silently break on a multi-node cluster.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all "
            "executors (for example an object-store or HDFS path)."
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/rillet/{job}/{uuid.uuid4().hex}"

