"""Streaming maintenance of the clean readings, hourly totals, moving-average residuals and
clean ratings, plus streaming object detection on arriving frames.

Every job reads its raw table as a file stream with a declared schema and handles each
micro-batch in ``foreachBatch``:

- valid rows are upserted into a clean table (``KeyedTable``) that only grows; late rows,
  repeats and corrections are absorbed by the table's max-wins rule, so nothing is dropped
  for lateness and no unbounded streaming state is kept;
- rejected rows are written to a quarantine folder per batch id (a replayed batch overwrites
  its own folder);
- derived tables (hourly totals, residuals) are recomputed only for the hours and windows
  that the batch touched and upserted in turn.

A batch takes ``BATCH_BYTES`` of files unless a number of files is given: each batch reads what it
touches of the tables, so a feed of many small files must not cost one batch for each.

Progress is checkpointed by Structured Streaming; every batch step is idempotent, so a job
stopped at any point resumes from its checkpoint without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.operators.detection import detect_objects
from orchard.operators.sequence import BLOCK_COL, HALO_COL, series_positions, time_bucket, with_halo_blocks
from orchard.operators.upsert import KeyedTable
from orchard.plans.anomaly import BLOCK_ROWS
from orchard.plans.ratings import clean_ratings, quarantine_ratings, ratings_table
from orchard.plans.readings import DEFAULT_BUCKET_SECONDS, quarantine_readings, valid_readings
from orchard.plans.video import label_lookup
from orchard.session import fresh_path
from orchard.sources.tables import TABLE_SCHEMAS, read_table, table_path

WINDOW = 50
GAP = 2
#: Size of the new files that one batch takes, about.
BATCH_BYTES = 256 << 20

CLEAN_READING_SCHEMA = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("value", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("readings", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)
RESIDUAL_SCHEMA = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("value", T.LongType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("residual", T.DoubleType()),
    ]
)


def readings_table(path: str) -> KeyedTable:
    return KeyedTable(path, CLEAN_READING_SCHEMA, ["zone", "ts"], ["ingested_at", "value"], "ts")


def hourly_table(path: str) -> KeyedTable:
    return KeyedTable(path, HOURLY_SCHEMA, ["zone", "window_start"], ["batch_id"], "window_start")


def residual_table(path: str) -> KeyedTable:
    return KeyedTable(path, RESIDUAL_SCHEMA, ["zone", "ts"], ["batch_id"], "ts")


def file_stream(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or a single file (whose
    folder then serves as the base path, so sibling files are not read). A batch takes
    ``files_per_trigger`` files, or about ``BATCH_BYTES`` of them."""
    reader = spark.readStream.schema(schema)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # The stream source treats a plain path as its partition base; a glob that matches
        # only this file keeps the folder as the base instead.
        reader = reader.option("basePath", path.rsplit("/", 1)[0])
        path = f"{path[:-1]}[{path[-1]}]"
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return reader.option(*limit).parquet(path)


def run_available(stream: DataFrame, handle_batch, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


# ---------------------------------------------------------------------------
# Readings
# ---------------------------------------------------------------------------


def stream_clean_readings(
    spark: SparkSession,
    source: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    hourly_dir: str | None = None,
    residual_dir: str | None = None,
) -> None:
    """Keep the clean readings table (and optionally hourly totals and residuals) up to
    date from the raw feed files under ``source``."""
    clean = readings_table(table_dir).create(spark)
    hourly = hourly_table(hourly_dir).create(spark) if hourly_dir else None
    residuals = residual_table(residual_dir).create(spark) if residual_dir else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        _write_batch(quarantine_readings(batch), quarantine_dir, batch_id)
        valid = valid_readings(batch).persist()
        try:
            if valid.isEmpty():
                return
            clean.merge(valid)
            if hourly is not None:
                hourly.merge(hourly_updates(clean.read(session, valid), valid, batch_id))
            if residuals is not None:
                residuals.merge(residual_updates(clean.read(session), valid, batch_id))
        finally:
            valid.unpersist()

    run_available(file_stream(spark, source, TABLE_SCHEMAS["ride_counts"], files_per_trigger), handle, checkpoint)


def hour_start(ts: F.Column) -> F.Column:
    return F.window(ts, "1 hour").start


def hourly_updates(clean: DataFrame, touched_rows: DataFrame, batch_id: int) -> DataFrame:
    """Totals of the hours that the batch touched, recomputed from the clean table, so a
    correction replaces its reading's old value instead of adding to it."""
    touched = touched_rows.select("zone", hour_start(F.col("ts")).alias("window_start")).distinct()
    rows = clean.withColumn("window_start", hour_start(F.col("ts"))).join(touched, ["zone", "window_start"], "left_semi")
    totals = rows.groupBy("zone", "window_start").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("value").cast("long").alias("total")
    )
    return totals.select(
        "zone",
        "window_start",
        F.lit(batch_id).cast("long").alias("batch_id"),
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "readings",
        "total",
    )


def residual_updates(
    clean: DataFrame, touched_rows: DataFrame, batch_id: int, window: int = WINDOW, gap: int = GAP
) -> DataFrame:
    """Residuals of the readings that the batch changed, and of the ``window + gap - 1`` readings
    after each, whose windows it may have changed. Readings before a zone's earliest change are
    taken with a per-zone top-k, not a full sort."""
    lead = window + gap - 1
    starts = touched_rows.groupBy("zone").agg(F.min("ts").alias("_from"))
    zone_rows = clean.join(starts, "zone", "inner")
    tail = zone_rows.where(F.col("ts") >= F.col("_from"))
    before = zone_rows.where(F.col("ts") < F.col("_from"))
    recent = before.withColumn("_r", F.row_number().over(Window.partitionBy("zone").orderBy(F.col("ts").desc()))).where(
        F.col("_r") <= lead
    ).drop("_r")
    changed = touched_rows.select("zone", "ts").distinct().withColumn("_changed", F.lit(True))
    rows = tail.unionByName(recent).join(changed, ["zone", "ts"], "left")
    # Positions within (zone, time bucket) pieces and halo blocks keep every window task
    # bounded, however many readings one zone has.
    rows = rows.withColumn("_bucket", time_bucket(F.col("ts"), DEFAULT_BUCKET_SECONDS))
    ranked = series_positions(rows, ["zone"], ["ts"], "_bucket", "_p")
    blocks = with_halo_blocks(ranked, "_p", BLOCK_ROWS, lead)
    block = Window.partitionBy("zone", BLOCK_COL).orderBy("_p")
    frame = block.rowsBetween(-lead, -gap)
    scored = blocks.select(
        "zone", "ts", "value", HALO_COL,
        F.max("_changed").over(block.rowsBetween(-lead, 0)).alias("_changed"),
        F.when(F.count("value").over(frame) == window, F.avg("value").over(frame)).alias("forecast"),
    )
    return scored.where(F.col("_changed") & ~F.col(HALO_COL)).select(
        "zone", "ts", F.lit(batch_id).cast("long").alias("batch_id"), "value", "forecast",
        (F.col("value") - F.col("forecast")).alias("residual"),
    )


# ---------------------------------------------------------------------------
# Ratings
# ---------------------------------------------------------------------------


def stream_clean_ratings(
    spark: SparkSession,
    source: str,
    movies: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> None:
    """Keep the clean ratings table up to date from rating event files under ``source``."""
    table = ratings_table(table_dir).create(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(quarantine_ratings(batch, movies), quarantine_dir, batch_id)
        table.merge(clean_ratings(batch, movies))

    run_available(file_stream(spark, source, TABLE_SCHEMAS["movie_ratings"], files_per_trigger), handle, checkpoint)


# ---------------------------------------------------------------------------
# Frames
# ---------------------------------------------------------------------------


def stream_detections(
    spark: SparkSession, source: str, label_map: DataFrame, sink_dir: str, checkpoint: str,
    files_per_trigger: int | None = None,
) -> None:
    """Detect objects on arriving frames and append one row per frame to a Parquet sink
    (the file sink records committed batches, so a replay never appends twice)."""
    frames = file_stream(spark, source, TABLE_SCHEMAS["video_frames"], files_per_trigger).withColumn("_names", label_lookup(label_map))
    detected = frames.select(
        "video_id",
        "frame_no",
        F.transform(
            detect_objects(F.col("image")),
            lambda d: F.struct(
                d["class_id"].alias("class_id"),
                F.try_element_at(F.col("_names"), d["class_id"]).alias("class_name"),
                d["score"].alias("score"),
                d["x1"].alias("x1"), d["y1"].alias("y1"), d["x2"].alias("x2"), d["y2"].alias("y2"),
            ),
        ).alias("objects"),
    )
    query = (
        detected.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Jobs of (spark, base_dir): stream the raw table to its end and return the result
# ---------------------------------------------------------------------------


def _readings_run(spark: SparkSession, base_dir: str, **extra: str) -> tuple[str, dict[str, str]]:
    root = fresh_path(spark, "readings-stream")
    paths = {"table_dir": f"{root}/clean", "quarantine_dir": f"{root}/quarantine", "checkpoint": f"{root}/checkpoint"}
    paths.update({k: f"{root}/{v}" for k, v in extra.items()})
    stream_clean_readings(spark, table_path(base_dir, "ride_counts"), **paths)
    return root, paths


def stream_readings_clean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, paths = _readings_run(spark, base_dir)
    return readings_table(paths["table_dir"]).read(spark)


def stream_zone_hourly_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, paths = _readings_run(spark, base_dir, hourly_dir="hourly")
    return hourly_table(paths["hourly_dir"]).read(spark).drop("batch_id")


def stream_window_residuals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, paths = _readings_run(spark, base_dir, residual_dir="residuals")
    return residual_table(paths["residual_dir"]).read(spark).drop("batch_id")


def stream_ratings_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_path(spark, "ratings-stream")
    stream_clean_ratings(
        spark, table_path(base_dir, "movie_ratings"), read_table(spark, base_dir, "movies"),
        f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoint",
    )
    return ratings_table(f"{root}/clean").read(spark)


def stream_frame_detection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_path(spark, "frame-stream")
    stream_detections(
        spark, table_path(base_dir, "video_frames"), read_table(spark, base_dir, "object_classes"),
        f"{root}/detections", f"{root}/checkpoint",
    )
    return spark.read.parquet(f"{root}/detections")
