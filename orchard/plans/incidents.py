"""Incidents: flagged readings of a zone that follow each other, so that one disturbance gives one alert.

Runs are found within blocks of positions, and only runs that touch the edge of their block, at most two
for each, are then joined across blocks. So no task holds all readings of a zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.plans.anomaly import BLOCK_ROWS, window_mean_anomaly_flags
from orchard.sources.tables import read_table


def _number_runs(df: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
    """Add ``run``: rows of the same ``keys`` share it if each begins right after the one before it ends."""
    order = Window.partitionBy(*keys).orderBy(first)
    begins = F.coalesce(F.col(first) != F.lag(last).over(order) + 1, F.lit(True))
    return df.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order)).drop("begins")


def _merged(runs: DataFrame, keys: list[str]) -> DataFrame:
    return runs.groupBy(*keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        F.sum("readings").alias("readings"), F.min("peak").alias("peak"),
    )


def incidents(flags: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row for each longest run of readings with flag 1 at consecutive positions of a zone.

    ``flags`` has ``zone, ts, pos, error, flag``. The peak is the reading with the largest error, the
    earliest on ties.
    """
    one = flags.where("flag = 1").select(
        "zone", F.expr(f"pos div {block_rows}").alias("block"), F.col("pos").alias("first"), F.col("pos").alias("last"),
        F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts"), F.lit(1).cast("long").alias("readings"),
        F.struct((-F.col("error")).alias("fall"), F.col("ts").alias("ts")).alias("peak"),
    )
    within = _merged(_number_runs(one, ["zone", "block"], "first", "last"), ["zone", "block", "run"]).drop("run", "block")
    at_edge = (F.col("first") % block_rows == 0) | (F.col("last") % block_rows == block_rows - 1)
    across = _merged(_number_runs(within.where(at_edge), ["zone"], "first", "last"), ["zone", "run"]).drop("run")
    return within.where(~at_edge).unionByName(across).select(
        "zone", "start_ts", "end_ts", "readings", (-F.col("peak.fall")).alias("largest_error"), F.col("peak.ts").alias("peak_ts")
    )


def anomaly_incidents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return incidents(window_mean_anomaly_flags(read_table(spark, base_dir, "ride_counts")))
