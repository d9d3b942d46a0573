"""Session helpers shared by the jobs.

Capture times are UTC wall-clock values, so every job runs with the session
time zone set to UTC.  Jobs that cut lineage read the shared checkpoint
folder from ``spark.checkpoint.dir`` and never choose a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Make the session read and format timestamps in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It comes from ``spark.checkpoint.dir`` (set by whoever runs the cluster)
    or from the SparkContext's checkpoint directory.  Jobs that need durable
    intermediate results fail loudly when neither is set instead of falling
    back to a local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder, so later steps (and lost
    executors) never recompute a long or iterative lineage.  The eager
    checkpoint computes ``df`` once, writing it as it goes."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_compressed(df: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`cut_lineage`, but as compressed columns, which take a fraction of the disk."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
