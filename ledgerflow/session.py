"""Session construction and the shared working folder.

Jobs that must write (stream checkpoints, stored tables, staged logs) put their files
under the cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.  Each
call gets a fresh sub-folder, so runs never overwrite one another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that keep results independent of the session's local clock and that let
# adaptive execution size shuffles at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    # Streaming state (windows, dedup keys, per-block hash sets) lives in RocksDB on the
    # executors' disks and is checkpointed incrementally, not held in JVM heap maps.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

# Bytes of input per initial shuffle partition; adaptive execution coalesces small ones.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, cores: int) -> int:
    """Initial shuffle partitions for a job reading ``input_bytes``: about one per
    256 MiB of input and never fewer than three per core, so partitions fit in
    executor memory at any scale and adaptive execution only has to merge."""
    return max(3 * cores, -(-input_bytes // TARGET_PARTITION_BYTES))


def build_session(master: str | None = None, app_name: str = "ledgerflow",
                  conf: dict[str, str] | None = None, input_bytes: int | None = None,
                  cores: int | None = None) -> SparkSession:
    """Return a session with the settings every job expects (UTC clock, AQE on).

    With ``input_bytes`` and ``cores`` (the cluster's total), the initial shuffle
    partition count is sized from the input.
    """
    builder = SparkSession.builder.appName(app_name)
    if input_bytes is not None and cores is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes, cores)))
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Raises when the session names none: a job must never fall back to a folder that
    only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerflow/{job}/{uuid.uuid4().hex}"
