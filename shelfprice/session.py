"""Spark session defaults and the shared work folder.

Jobs that persist tables or cut lineage write below the folder the cluster names in
``spark.checkpoint.dir``; it must be shared storage (HDFS, S3, ...) on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfprice", **conf: str) -> SparkSession:
    """Return a session with adaptive execution, UTC time and dynamic partition overwrite."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or one in the session's warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared work folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Folder of one job's tables below the work folder.

    A fixed folder per job lets reruns replace their own output; ``fresh`` adds a
    unique suffix for outputs that must not collide with an earlier run.
    """
    path = f"{work_root(spark)}/shelfprice/{job}"
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex}"
    return path
