"""Spark session defaults and the job workspace.

Jobs that write tables write them under the shared folder the cluster names
in ``spark.checkpoint.dir``.  The setting is read from the session; only when
it is unset (a laptop, a test) does :func:`workspace` choose a fresh local
folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "fleetcarbon", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


class NoSharedFolder(RuntimeError):
    """A cluster session without ``spark.checkpoint.dir``: jobs have nowhere
    shared to write."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a local master with no folder configured, a fresh local folder is
    chosen and registered; on a cluster the setting is required, since a
    folder on the driver's disk is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise NoSharedFolder("set spark.checkpoint.dir to a folder all executors share")
    local = tempfile.mkdtemp(prefix="fleetcarbon-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def workspace(spark: SparkSession, job: str) -> str:
    """A new folder, unique to this run of ``job``, for the tables it writes."""
    return f"{checkpoint_root(spark)}/fleetcarbon/{job}-{uuid.uuid4().hex[:12]}"
