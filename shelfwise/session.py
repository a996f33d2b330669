"""Session settings and the shared scratch folder.

Every job that stages or publishes tables writes below the folder named by
``spark.checkpoint.dir``: on a cluster that is a shared file system (HDFS, S3,
...) that all executors and the driver can reach, so a lost executor never
takes staged data with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/shelfwise/{purpose}-{uuid.uuid4().hex[:12]}"


def build_session(
    app_name: str = "shelfwise",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution stays on so Spark coalesces small shuffle partitions,
    splits skewed join partitions and switches joins to broadcast when a side
    turns out small at run time. ``checkpoint_dir`` is applied only when the
    cluster has not already named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not (
        spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    ):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
