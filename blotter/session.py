"""Spark session helpers: a session with sane defaults, the shared checkpoint folder,
and materialising intermediate results so that later stages reuse them.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


# Partition sizing for very large inputs, applied where the cluster sets none: scan splits
# and post-shuffle partitions of about 256 MB, starting from 8192 shuffle partitions that
# adaptive execution merges down to that size.
SCALE_DEFAULTS: dict[str, str] = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
}


def build_session(
    master: str | None = None,
    app_name: str = "blotter",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session configured for the incident jobs.

    Adaptive execution stays on (runtime broadcast conversion, partition coalescing and
    skew-join splitting), the session clock is UTC so that date formatting never shifts
    wall-clock values, and the web UI is off. ``checkpoint_dir`` is only applied when the
    cluster does not already name one in ``spark.checkpoint.dir``.

    Partition sizing (:data:`SCALE_DEFAULTS`) is filled in only where the cluster's own
    configuration leaves it unset. Without ``shuffle_partitions``, shuffles start from a high
    partition count that adaptive execution coalesces to about 256 MB each, so a shuffle of
    raw rows on a very large table never packs tens of gigabytes into one task, while a small
    aggregate still ends up in a handful of partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configured = spark.sparkContext.getConf()
    for key, value in SCALE_DEFAULTS.items():
        if key in conf or configured.contains(key):
            continue
        if key == "spark.sql.adaptive.coalescePartitions.initialPartitionNum" and shuffle_partitions:
            continue
        spark.conf.set(key, value)
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when it names none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job.

    Jobs that must write intermediate tables (streams, published datasets) use this so that
    every executor can read what another wrote, and so that a rerun never collides with an
    earlier one.
    """
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that write work tables."
        )
    return f"{root.rstrip('/')}/blotter/{purpose}/{uuid.uuid4().hex}"


def table_folder(spark: SparkSession, source: str, name: str) -> str:
    """The lasting folder of table ``name`` derived from data folder ``source``: the same on every run."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    if not root:
        raise RuntimeError("No shared folder for stored tables: set spark.checkpoint.dir")
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/blotter/tables/{key}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once so that several later stages can read it.

    With a shared checkpoint folder the rows are written there and the lineage is cut, so a
    lost executor never forces the upstream stages to run again. Without one (a local run)
    the rows are cached in memory and on disk instead.
    """
    if checkpoint_root(df.sparkSession):
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached


def store_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared checkpoint folder and read it back.

    Unlike an RDD checkpoint, the stored table is columnar: each later reader scans only the
    columns it selects and skips row groups by their statistics. Without a shared folder (a
    local run) the rows are cached in memory and on disk instead.
    """
    if not checkpoint_root(df.sparkSession):
        return materialize(df)
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
