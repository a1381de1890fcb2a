"""Session helpers: the shared checkpoint folder and fresh output folders under it."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


#: Settings for sessions that run image jobs: they bound the Arrow batches that a worker holds.
ARROW_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below this folder, which on a
    cluster is shared storage that survives the loss of an executor. It is read from the
    session and never invented here, because a machine-local folder would not be visible to
    other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder before running jobs "
            "that stage tables or checkpoint"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root, for one job's staged output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
