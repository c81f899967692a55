"""Session construction and the shared folders.

Checkpoints that only serve a running session go to the folder that Spark makes
for it below ``spark.checkpoint.dir``. What later sessions need (tables,
snapshots, models, stream checkpoints) lives below ``spark.pricegrid.store.dir``,
or below ``spark.checkpoint.dir`` itself where that is unset. Both folders are read
from the session; a library job never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Names the folder of stored data; any session of the cluster must reach it.
STORE_SETTING = "spark.pricegrid.store.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "pricegrid",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> None:
    """Apply the session settings the jobs depend on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    # Tables hash-partitioned by series_id join on (series_id, ts) without a reshuffle.
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that persist tables need a shared folder")
    return root.rstrip("/")


def store_root(spark: SparkSession) -> str:
    """The shared folder that keeps stored data between sessions."""
    root = spark.conf.get(STORE_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None)
    return (root or checkpoint_root(spark)).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the folder of stored data, e.g. ``work_path(spark, 'store', 'features')``."""
    return "/".join([store_root(spark), "pricegrid", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path below the folder of stored data that no earlier run has used."""
    return work_path(spark, *parts, uuid.uuid4().hex)
