"""Where jobs keep intermediate tables.

Intermediate tables, lineage cuts and streaming checkpoints go under the folder the cluster
names in ``spark.checkpoint.dir``: a shared file system every executor and the driver reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the jobs are designed around on a large cluster.  Adaptive execution sizes shuffle
# partitions from measured map output, turns small measured join sides into broadcasts, splits
# skewed join partitions (a hot location or a large group of copies) and balances rebalanced
# writes.  Start with enough shuffle partitions for the largest stage (about its shuffle bytes /
# 128 MB); adaptive execution coalesces the rest.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def apply_cluster_settings(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Apply ``CLUSTER_SETTINGS`` (plus ``overrides``) to a running session's SQL settings."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``); raises when unset."""
    folder = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not folder:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not folder:
        current = spark.sparkContext.getCheckpointDir()
        folder = current.rsplit("/", 1)[0] if current else None
    if not folder:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set: point it at a folder all executors can reach"
        )
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the shared folder, for one run's table or checkpoint."""
    return f"{shared_dir(spark)}/almanac/{name}-{uuid.uuid4().hex}"


def names_in(spark: SparkSession, folder: str) -> list[str] | None:
    """What lies directly in ``folder``; None when there is no such folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in files.listStatus(path)] if files.exists(path) else None


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove an intermediate table.  Only for folders that the caller itself has made in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
