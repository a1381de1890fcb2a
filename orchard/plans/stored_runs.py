"""Scoring runs that are kept: flagged readings, the zones' scaler and their thresholds, for later reuse.

A run is a folder with up to three tables, ``flags``, ``scaler`` and ``thresholds``, each partitioned by
``bucket``, a number that follows from the zone's text. Later runs read only the buckets that they need, and
the text itself stays a column, so that no zone's name is changed by being part of a path. Later readings are
scored with the stored figures alone: nothing is fitted again, and no later value changes a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.sequence import BLOCK_COL, HALO_COL, with_halo_blocks
from orchard.operators.thresholds import flag_at_threshold
from orchard.plans.anomaly import (
    BLOCK_ROWS,
    FRACTION,
    GAP,
    TEST_SIZE,
    WINDOW,
    attach_flags,
    first_target,
    flag_scored,
    moving_average_scores,
    sliding_window_frame,
)
from orchard.plans.readings import FEATURES, apply_zone_scaler, clean_readings, fit_zone_scaler, with_time_features
from orchard.session import fresh_path
from orchard.sources.sinks import store, write_table
from orchard.sources.tables import read_table

BUCKETS = 64

SCHEMAS = {
    "flags": "zone string, ts timestamp_ntz, pos long, value long, forecast double, error double, flag int, bucket int",
    "scaler": "zone string, n long, " + ", ".join(f"mean_{c} double, sd_{c} double" for c in FEATURES) + ", bucket int",
    "thresholds": "zone string, scored long, threshold double, k long, bucket int",
}


def zone_bucket(zone: Column) -> Column:
    """One of ``BUCKETS`` numbers that depends only on the zone's text."""
    return (F.conv(F.substring(F.md5(zone), 1, 8), 16, 10).cast("long") % BUCKETS).cast("int")


def save(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write one table of a run and read it back. A folder that already has it is an error."""
    spread = df.withColumn("bucket", zone_bucket(F.col("zone")))
    write_table(spread, f"{folder}/{name}", ["bucket"])
    return load(df.sparkSession, folder, name)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a stored run, with its ``bucket``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}")


def run_and_store(clean: DataFrame, folder: str, fraction: float = FRACTION) -> None:
    """Flag the last readings of each zone's clean series, and store flags, scaler and thresholds."""
    features = with_time_features(clean)
    scaler = save(fit_zone_scaler(features), folder, "scaler").drop("bucket")
    series = store(apply_zone_scaler(features, scaler), "standardized")
    flagged, thresholds = flag_scored(moving_average_scores(series), fraction)
    save(thresholds, folder, "thresholds")
    save(attach_flags(series, flagged, WINDOW, GAP, TEST_SIZE), folder, "flags")


def flags_with_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading of a stored run with its zone's scaler: mean and deviation of each feature."""
    scaler = load(spark, folder, "scaler")
    figures = [F.col(f"{kind}_{c}").alias(f"{c}_{kind}") for c in FEATURES for kind in ("mean", "sd")]
    return load(spark, folder, "flags").join(scaler.select("zone", "bucket", *figures), ["zone", "bucket"]).select(
        *[c.split()[0] for c in SCHEMAS["flags"].split(", ")], *[f"{c}_{kind}" for c in FEATURES for kind in ("mean", "sd")]
    )


def score_later(readings: DataFrame, first_new: Column, folder: str) -> DataFrame:
    """Score readings from position ``first_new`` of their zone with the run stored in ``folder``.

    ``readings`` has ``zone, ts, pos, value``; only the last ``WINDOW + GAP - 1`` readings before
    ``first_new`` are needed besides the new ones. Zones that the run didn't know get no forecast,
    and zones without a threshold no flag.
    """
    spark, lead = readings.sparkSession, first_target(WINDOW, GAP)
    scaler = load(spark, folder, "scaler").select("zone", "mean_value", "sd_value")
    thresholds = load(spark, folder, "thresholds").select("zone", "threshold")
    recent = readings.withColumn("_new", F.col("pos") >= first_new).where(F.col("pos") >= first_new - lead)
    z = F.when(F.col("sd_value") == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("mean_value")) / F.col("sd_value"))
    known = recent.join(scaler, "zone", "left").withColumn("z_value", z)
    blocks = with_halo_blocks(known, "pos", BLOCK_ROWS, lead)
    mean = F.avg("z_value").over(sliding_window_frame(WINDOW, GAP, BLOCK_ROWS))
    scored = blocks.withColumn("forecast", F.when(F.col("pos") >= lead, mean)).where(F.col("_new") & ~F.col(HALO_COL)).drop(BLOCK_COL)
    return scored.withColumn("error", F.abs(F.col("z_value") - F.col("forecast"))).join(thresholds, "zone", "left").select(
        "zone", "ts", "pos", "value", "forecast", "error", "threshold", flag_at_threshold(F.col("error"), F.col("threshold")).alias("flag")
    )


# ---------------------------------------------------------------------------
# Jobs of (spark, base_dir)
# ---------------------------------------------------------------------------


def write_flagged_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a scoring run over the whole feed and read its readings back with their scaler."""
    folder = fresh_path(spark, "scoring-run")
    run_and_store(clean_readings(read_table(spark, base_dir, "ride_counts")), folder)
    return flags_with_scaler(spark, folder)


def score_later_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score each zone's last readings with a run that was stored before they came in."""
    clean = store(clean_readings(read_table(spark, base_dir, "ride_counts")), "clean-readings")
    counts = clean.groupBy("zone").agg((F.count("*") - TEST_SIZE).alias("first_new"))
    readings = store(clean.join(counts, "zone"), "counted-readings")
    folder = fresh_path(spark, "earlier-run")
    run_and_store(readings.where("pos < first_new").drop("first_new"), folder)
    return score_later(readings, F.col("first_new"), folder)
