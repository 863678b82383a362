"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Timestamps are wall-clock values without a
# zone, so the session zone is pinned to UTC; adaptive execution re-plans
# shuffles and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # A place document that repeats a key is still a document (the last value counts).
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state (first sightings per place, seen paths) lives in
    # RocksDB on local disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commit only the changes of each micro-batch instead of full snapshots.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "canvass",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and job output.

    Reads ``spark.checkpoint.dir`` (or a directory set through
    ``SparkContext.setCheckpointDir``). Only a local-mode session without
    that setting gets a fresh temporary folder of its own; a cluster session
    must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="canvass-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/canvass/{name}-{uuid.uuid4().hex[:12]}"


def state_dir(spark: SparkSession, name: str, data_dir: str, version: str = "") -> str:
    """The folder in which a job keeps its state between runs over one input.

    It lies under ``spark.checkpoint.dir`` and depends only on the job's name
    and the input's path, so the next run continues where the last one ended.
    Another ``version`` of the input starts afresh.
    """
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None) or root
    key = hashlib.sha256((data_dir.rstrip("/") + version).encode()).hexdigest()[:16]
    return f"{configured.rstrip('/')}/canvass-state/{name}-{key}"


def table_path(root: str, name: str) -> str:
    """Path of a named parquet table in a folder of tables."""
    return os.path.join(root, f"{name}.parquet")


def durable(df):
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once.

    ``Dataset.checkpoint`` evaluates its input once to count it and again to
    write the checkpoint files; persisting first lets the write read the
    cached rows. The cache is dropped once the checkpoint is written, so the
    result depends only on files in the shared folder and survives the loss
    of any executor.
    """
    from pyspark import StorageLevel
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def write_once(df, name: str):
    """Write ``df`` to a fresh folder under the checkpoint root and read it from there.

    Like :func:`durable`, for rows with long texts: these are compressed, never
    held in a cache, and only read by those who ask for their column.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df):
    """Give a small input at least as many partitions as the cluster has cores.

    A table stored as a few large row groups scans as a few busy tasks even
    when it is small; heavy per-row work (JSON parsing) then runs serially.
    Large inputs already scan as many partitions and are left unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
