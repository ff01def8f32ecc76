"""Spark session settings and the shared working folder.

Jobs that write intermediate tables (landed snapshots, stream sinks, saved models)
put them below the folder that the cluster names in ``spark.checkpoint.dir``.  On a
cluster this must be a shared file system; the helpers here never invent a
machine-local folder unless the session runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every ratecast job relies on: UTC calendar arithmetic, ANSI casts
# (a strict cast fails the job), and adaptive execution for skew and coalescing.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # State beyond this memory is read from local disk; each batch saves its changes only.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ratecast", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the ratecast defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled",
                "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, SESSION_DEFAULTS[key])
    apply_state_store(spark)


def apply_state_store(spark: SparkSession) -> None:
    """Keep the state of streams that start from now on in RocksDB, so that it may outgrow memory.

    A stream that is resumed keeps the store it began with.
    """
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql.streaming.stateStore."):
            spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode an unset setting is filled with a fresh temporary folder; on a
    cluster an unset setting is an error, because a machine-local folder would be
    lost with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ratecast jobs")
    root = tempfile.mkdtemp(prefix="ratecast-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared working folder; ``unique`` adds a fresh run id."""
    pieces = [checkpoint_root(spark), "ratecast", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex[:12])
    return os.path.join(*pieces)
