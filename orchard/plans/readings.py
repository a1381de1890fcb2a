"""Zone reading feeds: cleaning, quarantine and per-zone features.

Raw feed rows arrive with text timestamps in two layouts, padding, junk, null values,
repeated deliveries and later corrections. ``clean_readings`` turns them into one
time-ordered series per zone with a gap-free position ``pos``; ``quarantine_readings``
lists what was rejected and why. Everything downstream (features, windows, anomaly flags)
starts from the clean series.

Scale notes: the feed is read and parsed once; its latest readings are stored, and their
positions are ranked by (zone, time bucket), so a zone of any length is spread over many tasks. Per-zone statistics are aggregated with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.timeparse import awake_flag, hour_of_day, parse_reading_time
from orchard.operators.sequence import series_positions, time_bucket
from orchard.session import fresh_path
from orchard.sources.sinks import store
from orchard.sources.tables import read_table

# Width of the time buckets that split a zone's series for ranking: 30 days.
DEFAULT_BUCKET_SECONDS = 30 * 86400

BUCKET_COL = "_bucket"


def valid_readings(raw: DataFrame) -> DataFrame:
    """Rows with a real reading time and a value, with the parsed time as ``ts``."""
    return raw.select(
        "zone",
        parse_reading_time(F.col("timestamp")).alias("ts"),
        "value",
        "ingested_at",
    ).where(F.col("ts").isNotNull() & F.col("value").isNotNull())


def upsert_latest(valid: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the latest ``ingested_at`` wins, then the largest value.

    ``max`` over a struct compares its fields in order, so this is a plain hash aggregate
    (repeated deliveries collapse into the same group) rather than a sort per key.
    """
    best = valid.groupBy(*keys).agg(F.max(F.struct("ingested_at", "value")).alias("_w"))
    return best.select(*keys, F.col("_w.value").alias("value"), F.col("_w.ingested_at").alias("ingested_at"))


def clean_readings_bucketed(
    raw: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """The clean series with its internal time bucket column kept, for reuse downstream."""
    valid = valid_readings(raw).withColumn(BUCKET_COL, time_bucket(F.col("ts"), bucket_seconds))
    # Stored, because numbering the rows and most later steps read them more than once.
    clean = store(upsert_latest(valid, ["zone", BUCKET_COL, "ts"]), "latest-readings")
    return series_positions(clean, ["zone"], ["ts"], BUCKET_COL, "pos")


def clean_readings(raw: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One clean row per zone and parsed time: ``zone, ts, value, ingested_at, pos``."""
    return clean_readings_bucketed(raw, bucket_seconds).select(
        "zone", "ts", "value", "ingested_at", "pos"
    )


def quarantine_readings(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that cannot enter the clean series, with ``reason``.

    ``bad_timestamp`` (null or not a real time in an accepted layout) is checked before
    ``null_value``. Rejected rows are filtered before the distinct, so only they shuffle.
    """
    ts = parse_reading_time(F.col("timestamp"))
    reason = F.when(ts.isNull(), F.lit("bad_timestamp")).when(
        F.col("value").isNull(), F.lit("null_value")
    )
    return (
        raw.select("zone", "timestamp", "value", "source_file", "ingested_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def with_time_features(clean: DataFrame) -> DataFrame:
    """Add ``hours`` (0..23) and ``awake`` (1 for hour 0 and 6..23, else 0)."""
    return clean.withColumn("hours", hour_of_day(F.col("ts"))).withColumn(
        "awake", awake_flag(F.col("hours"))
    )


def zone_stats(clean: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum of each zone's clean values."""
    return clean.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


FEATURES = ("value", "hours", "awake")


def fit_zone_scaler(features: DataFrame, cols: tuple[str, ...] = FEATURES) -> DataFrame:
    """The fitted z-score scaler: per zone, row count and mean and population deviation of
    each feature. Fitting is separate from applying, so a caller can fit on training rows."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"mean_{c}"), F.stddev_pop(x).alias(f"sd_{c}")]
    return features.groupBy("zone").agg(*aggs)


def apply_zone_scaler(
    features: DataFrame, scaler: DataFrame, cols: tuple[str, ...] = FEATURES
) -> DataFrame:
    """Add ``z_<col>`` = (x - mean) / sd per zone; 0 where sd is 0."""
    out = features.join(scaler, "zone", "inner")
    for c in cols:
        sd = F.col(f"sd_{c}")
        z = F.when(sd == 0, F.lit(0.0)).otherwise((F.col(c).cast("double") - F.col(f"mean_{c}")) / sd)
        out = out.withColumn(f"z_{c}", z)
    return out.drop(*[f"mean_{c}" for c in cols], *[f"sd_{c}" for c in cols])


def standardized_series(raw: DataFrame) -> DataFrame:
    """Clean readings with time features, per-zone z-scores and the zone's row count ``n``."""
    feats = with_time_features(clean_readings(raw))
    return apply_zone_scaler(feats, fit_zone_scaler(feats))


def staged_standardized_series(raw: DataFrame) -> DataFrame:
    """``standardized_series`` computed once and written as a Parquet table below the
    shared checkpoint folder, for jobs that read it several times (scoring, thresholds and
    pass-through); the table also cuts the lineage back to the raw feed."""
    spark = raw.sparkSession
    path = fresh_path(spark, "standardized")
    standardized_series(raw).write.parquet(path)
    return spark.read.parquet(path)


def holdout_starts(clean: DataFrame, test_size: int = 1000) -> DataFrame:
    """Per zone: ``n`` and the time of the row at ``pos = n - test_size`` (null if n < T)."""
    n = clean.groupBy("zone").agg(F.count(F.lit(1)).alias("n"))
    start = (
        clean.join(n, "zone")
        .where(F.col("pos") == F.col("n") - F.lit(test_size))
        .select("zone", F.col("ts").alias("holdout_start"))
    )
    return n.join(start, "zone", "left").select("zone", "n", "holdout_start")


def awake_asleep_histogram(features: DataFrame, bins: int = 10) -> DataFrame:
    """Per zone, awake and asleep value shares in ``bins`` equal bins spanning the asleep
    values. Awake values outside that span count in the denominator only. A zero span is
    widened by 0.5 each way. Zones without asleep readings give no rows."""
    v = F.col("value").cast("double")
    edges = (
        features.where(F.col("awake") == 0)
        .groupBy("zone")
        .agg(F.min(v).alias("_lo0"), F.max(v).alias("_hi0"))
        .select(
            "zone",
            F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("lo"),
            F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("hi"),
        )
    )
    category = F.when(F.col("awake") == 0, F.lit("asleep")).otherwise(F.lit("awake"))
    binned = features.join(edges, "zone", "inner").select(
        "zone",
        category.alias("category"),
        F.when(
            v.between(F.col("lo"), F.col("hi")),
            F.least(
                F.lit(bins),
                F.floor(F.lit(bins) * (v - F.col("lo")) / (F.col("hi") - F.col("lo"))).cast("int") + 1,
            ),
        ).alias("bin"),
    )
    counts = binned.groupBy("zone", "category").agg(
        F.count(F.lit(1)).alias("_total"),
        F.array(*[F.count_if(F.col("bin") == b) for b in range(1, bins + 1)]).alias("_counts"),
    )
    # Every zone with asleep readings gets all bins of both categories, even empty ones.
    grid = edges.withColumn("category", F.explode(F.array(F.lit("asleep"), F.lit("awake"))))
    zeros = F.array_repeat(F.lit(0).cast("long"), bins)
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return (
        grid.join(counts, ["zone", "category"], "left")
        .select(
            "zone",
            "category",
            "lo",
            "hi",
            "_total",
            F.posexplode(F.coalesce(F.col("_counts"), zeros)).alias("_i", "count"),
        )
        .select(
            "zone",
            "category",
            (F.col("_i") + 1).cast("int").alias("bin"),
            (F.col("lo") + F.col("_i") * width).alias("bin_low"),
            (F.col("lo") + (F.col("_i") + 1) * width).alias("bin_high"),
            F.col("count").cast("long").alias("count"),
            (F.lit(100.0) * F.col("count") / F.nullif(F.col("_total"), F.lit(0))).alias("percent"),
        )
    )


# ---------------------------------------------------------------------------
# Jobs of (spark, base_dir)
# ---------------------------------------------------------------------------


def readings_clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the raw feed and store the clean series table."""
    return store(clean_readings(read_table(spark, base_dir, "ride_counts")), "clean-readings")


def readings_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the rejected feed rows with their reason."""
    return store(quarantine_readings(read_table(spark, base_dir, "ride_counts")), "quarantined-readings")


def reading_time_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_readings(read_table(spark, base_dir, "ride_counts"))
    return with_time_features(clean).select("zone", "ts", "value", "hours", "awake")


def zone_series_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return zone_stats(clean_readings(read_table(spark, base_dir, "ride_counts")))


def awake_asleep_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_readings(read_table(spark, base_dir, "ride_counts"))
    return awake_asleep_histogram(with_time_features(clean))


def series_standardize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    std = standardized_series(read_table(spark, base_dir, "ride_counts"))
    return std.select("zone", "ts", "pos", "z_value", "z_hours", "z_awake")


def holdout_start_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return holdout_starts(clean_readings(read_table(spark, base_dir, "ride_counts")))
