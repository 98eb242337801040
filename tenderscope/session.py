"""Session helpers: building a session for command-line runs and locating the shared work folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession


def build_session(master: str | None = "local[*]", app_name: str = "tenderscope",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """A session with adaptive execution on.

    On a cluster pass `master=None`, so spark-submit's settings apply:
    there `spark.sql.shuffle.partitions` should be set high (about the largest shuffle divided by
    128 MB, e.g. several thousand for a full register) and adaptive execution coalesces each shuffle
    down to partitions of the advisory size, splits skewed join partitions, and never lets a hot key
    shrink the number of tasks. The shared checkpoint folder comes through `spark.checkpoint.dir`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared `spark.checkpoint.dir`, where staged tables, exports and
    stream checkpoints live. The setting must name storage every executor can reach."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return posixpath.join(base.rstrip("/"), "tenderscope", *parts)
