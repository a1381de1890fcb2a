import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orchard.operators.detection import detect_objects
from orchard.plans import ratings
from orchard.session import fresh_path
from orchard.sources.tables import read_table
from orchard.streaming import feeds

SQL_CASES = [
    (feeds.stream_readings_clean_job, "clean_readings_unpositioned", ["zone", "ts"]),
    (feeds.stream_zone_hourly_totals_job, "zone_hourly_totals", ["zone", "window_start"]),
    (feeds.stream_window_residuals_job, "moving_average_residuals", ["zone", "ts"]),
    (feeds.stream_ratings_upsert_job, "clean_ratings", ["user_id", "movie_id"]),
]


def _split(src, folder, parts):
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * step, step), path)
    return paths


def test_ratings_stream_in_small_batches(spark, sf001, scratch_dir):
    raw = os.path.join(sf001, "movie_ratings.parquet")
    folder = os.path.join(scratch_dir, "ratings")
    _split(raw, folder, 5)
    root = fresh_path(spark, "ratings-stream-test")
    movies = spark.read.parquet(os.path.join(sf001, "movies.parquet"))
    feeds.stream_clean_ratings(spark, folder, movies, f"{root}/clean", f"{root}/q", f"{root}/cp", files_per_trigger=2)
    got = feeds.ratings_table(f"{root}/clean").read(spark)
    want = ratings.clean_ratings(spark.read.parquet(raw), movies)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_reading_rescores_only_the_windows_after_it(spark):
    clean = spark.range(400).selectExpr("'Z1' as zone", "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, cast(30 * id as int)) as ts", "id as value", "timestamp_ntz'2024-02-01' as ingested_at")
    late = clean.where("value = 100")
    updates = feeds.residual_updates(clean, late, 7).collect()
    assert sorted(r.value for r in updates) == list(range(100, 100 + feeds.WINDOW + feeds.GAP))


def test_stream_detects_what_a_batch_does(spark, sf001):
    """Every frame once, with the objects that the detector finds outside a stream."""
    frames = read_table(spark, sf001, "video_frames")
    found = feeds.stream_frame_detection_job(spark, sf001)
    assert found.count() == frames.count()
    objects = frames.select(detect_objects(F.col("image")).alias("d")).agg(F.sum(F.size("d"))).first()[0]
    assert found.agg(F.sum(F.size("objects"))).first()[0] == objects > 0


def test_a_feed_of_small_files_is_read_in_one_batch(spark, sf001, scratch_dir):
    raw = spark.read.parquet(f"{sf001}/ride_counts.parquet")
    raw.repartition(5).write.parquet(f"{scratch_dir}/ride_counts.parquet")
    _, paths = feeds._readings_run(spark, scratch_dir)
    assert [d for d in sorted(os.listdir(paths["quarantine_dir"].removeprefix("file:"))) if d.startswith("batch=")] == ["batch=0"]
    assert feeds.readings_table(paths["table_dir"]).read(spark).count() == feeds.stream_readings_clean_job(spark, sf001).count()
