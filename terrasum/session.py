"""Session helpers: scratch locations for materialised tables and sink output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage is cut and sink output is staged only there, never in a
    machine-local temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # a single-machine session: its own temporary folder is shared by every task
        root = tempfile.mkdtemp(prefix="terrasum-checkpoint-")
        spark.conf.set(CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/terrasum-{label}-{uuid.uuid4().hex[:12]}"


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt out by their keys over all partitions of a shuffle, however few bytes these hold.

    For steps that take much longer than the size of their rows suggests: a stated number of partitions is kept.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    Used where a plan is reused by several branches or an expensive Python
    step must not be repeated after an executor is lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
