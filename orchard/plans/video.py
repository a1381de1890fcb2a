"""Video frame tables: sampling, clip assembly, inventory and object detection.

Videos arrive as decoded frames (one image row per video and frame number, at the video's
own frame rate) plus a metadata table. Sampling takes a time span at a fixed rate: tick k of
``[start, end)`` at ``rate`` per second maps to frame ``floor((start * rate + k) * fps / rate)``,
computed in decimal arithmetic so that 29.97 fps is exact. Ticks are generated per video
with ``sequence`` and equi-joined to the frames, so only sampled frames move on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.operators.detection import Detector, colour_region_detector, detect_objects, draw_boxes
from orchard.operators.detection_quality import class_colours, colour_class_detector, detection_quality, in_span
from orchard.session import fresh_path
from orchard.sources.tables import read_table

START_SEC = 8
END_SEC = 18
RATE = 5
FPS_OUT = 5


def frame_readable(image) -> F.Column:
    return F.coalesce((image["height"] > 0) & (image["width"] > 0), F.lit(False))


def exact_fps(fps: F.Column) -> F.Column:
    """The frame rate as a decimal, so products with whole seconds are exact."""
    return fps.cast("string").cast("decimal(20,12)")


def sample_ticks(videos: DataFrame, start: int = START_SEC, end: int = END_SEC, rate: int = RATE) -> DataFrame:
    """One row per video and tick: ``tick``, ``t_sec`` and the source ``frame_no``."""
    n_ticks = (end - start) * rate
    ticks = videos.select("video_id", "fps", F.explode(F.sequence(F.lit(0), F.lit(n_ticks - 1))).alias("tick"))
    frame_no = F.floor((F.lit(start * rate) + F.col("tick")) * exact_fps(F.col("fps")) / F.lit(rate)).cast("long")
    return ticks.select(
        "video_id",
        F.col("tick").cast("int").alias("tick"),
        (F.lit(float(start)) + F.col("tick") / F.lit(float(rate))).alias("t_sec"),
        frame_no.alias("frame_no"),
    )


def sample_frames(
    videos: DataFrame, frames: DataFrame, start: int = START_SEC, end: int = END_SEC, rate: int = RATE
) -> DataFrame:
    """Readable frames at the sampled ticks; repeated frame rows count once."""
    ticks = sample_ticks(videos, start, end, rate)
    readable = frames.where(frame_readable(F.col("image")))
    return (
        ticks.join(readable, ["video_id", "frame_no"], "inner")
        .dropDuplicates(["video_id", "frame_no", "tick"])  # as the join has dealt the images already
        .select("video_id", "tick", "t_sec", "frame_no", "image")
    )


def assemble_clip(sampled: DataFrame, fps_out: int = FPS_OUT) -> DataFrame:
    """Number each video's sampled frames 1, 2, ... by tick, closing gaps; ``t_out`` is the
    frame's time in the output clip. Ticks are numbered without their images and joined back."""
    w = Window.partitionBy("video_id").orderBy("tick")
    ticks = sampled.select(F.col("video_id").alias("video_id"), F.col("tick").alias("tick"))
    numbered = ticks.withColumn("seq", F.row_number().over(w).cast("int"))
    return sampled.join(numbered, ["video_id", "tick"]).select(
        "video_id", "seq", "tick", "frame_no", ((F.col("seq") - 1) / F.lit(float(fps_out))).alias("t_out"), "image"
    )


def write_clip(clip: DataFrame, path: str) -> None:
    """Store frames range-partitioned by video and sorted by ``seq`` within each file."""
    clip.repartitionByRange("video_id", "seq").sortWithinPartitions("video_id", "seq").write.parquet(path)


def video_inventory(videos: DataFrame, frames: DataFrame) -> DataFrame:
    """Per video: declared and present frames, gaps, repeats, unreadable frames, duration,
    and whether every frame of seconds 8 to 18 is present and readable."""
    per_frame = frames.groupBy("video_id", "frame_no").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(frame_readable(F.col("image")).cast("int")).alias("_ok"),
    )
    meta = videos.select(
        "video_id",
        "fps",
        "n_frames",
        F.floor(F.lit(START_SEC) * exact_fps(F.col("fps"))).cast("long").alias("_lo"),
        F.floor(F.lit(END_SEC) * exact_fps(F.col("fps"))).cast("long").alias("_hi"),
    )
    joined = per_frame.join(meta.select("video_id", "_lo", "_hi"), "video_id", "inner")
    stats = joined.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.max("frame_no").alias("max_frame_no"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if(F.col("_ok") == 0).alias("unreadable"),
        F.count_if((F.col("_ok") == 1) & (F.col("frame_no") >= F.col("_lo")) & (F.col("frame_no") < F.col("_hi"))).alias(
            "_window_ok"
        ),
    )
    out = meta.join(stats, "video_id", "left")
    return out.select(
        "video_id",
        "fps",
        F.col("n_frames").alias("declared"),
        F.coalesce(F.col("frames"), F.lit(0)).cast("long").alias("frames"),
        "max_frame_no",
        F.coalesce(F.col("max_frame_no") + 1 - F.col("frames"), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.col("unreadable"), F.lit(0)).cast("long").alias("unreadable"),
        ((F.col("max_frame_no") + 1) / F.col("fps")).alias("duration_sec"),
        (F.coalesce(F.col("_window_ok"), F.lit(0)) == F.col("_hi") - F.col("_lo")).alias("covers_window"),
    )


def label_lookup(label_map: DataFrame) -> F.Column:
    """The label map as a map column, for names inside an array; Spark computes it once per query."""
    labels = label_map.where("class_id is not null").dropDuplicates(["class_id"])
    entries = F.collect_list(F.struct(F.col("class_id").cast("int"), "class_name"))
    return labels.agg(F.map_from_entries(entries)).scalar()


def label_detections(detections: DataFrame, label_map: DataFrame) -> DataFrame:
    """Attach ``class_name`` to detection rows by ``class_id`` (null when unmapped)."""
    names = label_map.dropDuplicates(["class_id"]).select("class_id", "class_name")
    columns = [c for c in detections.columns if c != "class_name"]
    return detections.select(columns).join(names, "class_id", "left").select(*columns, "class_name")


def detect_sampled(sampled: DataFrame, detector: Callable[[], Detector] = colour_region_detector) -> DataFrame:
    """Sampled frames with their ``detections`` array; ``detector`` makes a detector in each task."""
    return sampled.withColumn("detections", detect_objects(F.col("image"), detector))


def detection_rows(detected: DataFrame, label_map: DataFrame) -> DataFrame:
    """One row per detected object, with its class name."""
    rows = detected.select("video_id", "tick", "t_sec", "frame_no", F.posexplode("detections").alias("object_no", "d"))
    flat = rows.select(
        "video_id", "tick", "t_sec", "frame_no", "object_no",
        F.col("d.class_id").alias("class_id"), F.col("d.score").alias("score"),
        F.col("d.x1").alias("x1"), F.col("d.y1").alias("y1"), F.col("d.x2").alias("x2"), F.col("d.y2").alias("y2"),
    )
    return label_detections(flat, label_map)


def appearance_timeline(objects: DataFrame) -> DataFrame:
    """Per video and class: first and last sampled time with the class, frames seen, best score."""
    return objects.groupBy("video_id", "class_id", "class_name").agg(
        F.min("t_sec").alias("first_t_sec"),
        F.max("t_sec").alias("last_t_sec"),
        F.countDistinct("tick").alias("frames_seen"),
        F.max("score").alias("max_score"),
    )


def annotate_clip(
    sampled: DataFrame, label_map: DataFrame, detector: Callable[[], Detector] = colour_region_detector
) -> DataFrame:
    """Number the clip, then detect, name and draw objects on its frames. Names are
    looked up inside each row, so the detector runs once per frame and nothing is joined."""
    detected = detect_sampled(assemble_clip(sampled), detector).withColumn("_names", label_lookup(label_map))
    objects = F.transform(
        "detections",
        lambda d: F.struct(
            d["class_id"].alias("class_id"),
            F.try_element_at(F.col("_names"), d["class_id"]).alias("class_name"),
            d["score"].alias("score"),
            d["x1"].alias("x1"),
            d["y1"].alias("y1"),
            d["x2"].alias("x2"),
            d["y2"].alias("y2"),
        ),
    )
    return detected.select(
        "video_id", "seq", "tick", "frame_no", "t_out", objects.alias("objects"),
        draw_boxes(F.col("image"), F.col("detections")).alias("image"),
    )


def colour_detector(videos: DataFrame, frames: DataFrame, boxes: DataFrame) -> Callable[[], Detector]:
    """A detector that knows the classes' colours from annotated frames outside the sampled seconds."""
    sampled = in_span(F.col("frame_no"), F.col("fps"), START_SEC, END_SEC)
    other = boxes.join(videos.select("video_id", "fps"), "video_id").where(~sampled).drop("fps")
    colours = class_colours(frames, other)
    return lambda: colour_class_detector(colours)


def evaluate_detector(
    sampled: DataFrame, boxes: DataFrame, label_map: DataFrame, detector: Callable[[], Detector]
) -> DataFrame:
    """Precision and recall of ``detector`` per class, over the distinct frames of ``sampled``."""
    detected = detect_sampled(sampled.dropDuplicates(["video_id", "frame_no"]), detector)
    quality = label_detections(detection_quality(detected, boxes), label_map)
    return quality.select("class_id", "class_name", "truth", "detections", "matched", "precision", "recall")


# ---------------------------------------------------------------------------
# Jobs of (spark, base_dir)
# ---------------------------------------------------------------------------


def _sampled(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_frames(read_table(spark, base_dir, "videos"), read_table(spark, base_dir, "video_frames"))


def frame_sampling_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sampled(spark, base_dir)


def clip_assembly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assemble the sampled clip, store it in frame order and return the stored table."""
    path = fresh_path(spark, "clip")
    write_clip(assemble_clip(_sampled(spark, base_dir)), path)
    return spark.read.parquet(path).select("video_id", "seq", "tick", "frame_no", "t_out", "image")


def video_inventory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return video_inventory(read_table(spark, base_dir, "videos"), read_table(spark, base_dir, "video_frames"))


def draw_detections_job(spark: SparkSession, base_dir: str) -> DataFrame:
    detected = detect_sampled(_sampled(spark, base_dir))
    return detected.select(
        "video_id", "tick", "frame_no", "detections", draw_boxes(F.col("image"), F.col("detections")).alias("image")
    )


def object_appearance_timeline_job(spark: SparkSession, base_dir: str) -> DataFrame:
    objects = detection_rows(detect_sampled(_sampled(spark, base_dir)), read_table(spark, base_dir, "object_classes"))
    return appearance_timeline(objects)


def video_object_detection_job(
    spark: SparkSession, base_dir: str, detector: Callable[[], Detector] = colour_region_detector
) -> DataFrame:
    """Sample, detect, name, draw and reassemble; the annotated clip is stored in frame
    order and the stored table is returned."""
    clip = annotate_clip(_sampled(spark, base_dir), read_table(spark, base_dir, "object_classes"), detector)
    path = fresh_path(spark, "annotated-clip")
    write_clip(clip, path)
    return spark.read.parquet(path)


def detector_evaluation_job(
    spark: SparkSession, base_dir: str, detector: Callable[[], Detector] | None = None
) -> DataFrame:
    """Measure ``detector``, or one that learns from the annotated frames around the sampled seconds."""
    videos, frames, boxes = (read_table(spark, base_dir, name) for name in ("videos", "video_frames", "frame_boxes"))
    detector = detector or colour_detector(videos, frames, boxes)
    return evaluate_detector(sample_frames(videos, frames), boxes, read_table(spark, base_dir, "object_classes"), detector)
