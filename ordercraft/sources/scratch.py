"""Where jobs keep intermediate tables: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Intermediate tables must survive the loss of any executor, so they go to
    this shared folder.  Only a local-mode session (one machine, where a
    temporary folder is shared by every task) without the setting gets a fresh
    temporary folder; a cluster session without it is refused.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for intermediate tables"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/ordercraft/{job}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder and read back: computed once however often it is
    used, and of a size that Spark knows when it picks a join."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
