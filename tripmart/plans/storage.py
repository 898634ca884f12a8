"""Where jobs keep their tables: the cluster's shared checkpoint folder, read from the session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster the setting is required, since task output must land on storage every
    executor can reach. Only a local-mode session without the setting gets a private
    temporary folder, which is then recorded in the session so later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if context is not None:
        root = context.getConf().get(CHECKPOINT_DIR_CONF, None)
        if root:
            return root.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tripmart-")
    spark.conf.set(CHECKPOINT_DIR_CONF, root)
    context.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/tripmart/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """df written once to a fresh run folder and read back, so that several steps can use it
    without computing it again."""
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
