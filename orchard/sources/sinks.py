"""Table sinks: write a job's result below the shared checkpoint folder and read it back.

Writing the result both delivers the table and cuts its lineage: later readers (and any
retried stage) start from the stored files instead of recomputing from the raw inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orchard.session import fresh_path


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store(df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root; return the stored table with
    the original column order."""
    spark = df.sparkSession
    path = fresh_path(spark, label)
    write_table(df, path, partition_by)
    # The written schema is given on read, so partition values keep their types.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
