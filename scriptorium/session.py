"""Session helpers: the shared work folder, table readers and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans
# joins and partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (running n-gram counts, hourly windows) kept in RocksDB
    # on local disk with checkpointed changes, so it need not fit in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

SPREAD_SCANS = "spark.scriptorium.spreadScans"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh local
    folder is made and set. On a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="scriptorium-checkpoint-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back.

    The rows are computed once, later reads prune columns, and a lost
    executor costs a re-read instead of a recomputation.
    """
    path = fresh_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, key: str | None = None) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``.

    With ``key`` and the session setting ``spark.scriptorium.spreadScans`` at
    ``true``, the rows are hash-partitioned on that key over all cores first.
    That helps where a table is one file with one row group, which a single
    task would read and process alone. Leave it off for tables of many files:
    there it only adds a shuffle.
    """
    table = spark.read.parquet(table_path(tables_dir, name))
    if key is None or spark.conf.get(SPREAD_SCANS, "false") != "true":
        return table
    return table.repartition(spark.sparkContext.defaultParallelism, key)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    The rows are cached while the checkpoint is written, so they are computed
    once; the checkpoint keeps the partitioning of ``df``. The cache is only
    a speed-up: blocks lost with an executor are recomputed.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
