"""Detections against annotated boxes, and a detector that learns its classes' colours from such boxes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.operators.detection import Detector, _iou, _regions

OVERLAP = 0.5
#: Boxes of each class that colours are learnt from, and how far a pixel may be from its class's colour.
BOXES_PER_CLASS, COLOUR_DISTANCE = 500, 24.0
BOX = ("class_id", "x1", "y1", "x2", "y2")


def match_boxes(detections: Sequence[tuple], truth: Sequence[tuple], overlap: float = OVERLAP) -> list[bool]:
    """Which ``detections`` (class_id, score, x1, y1, x2, y2) of one image match a box of ``truth`` of their class.

    Higher scores choose first and take the free box that they overlap most, by intersection over
    union; each box is taken once. Equal scores choose from the top left.
    """
    free, matched = list(truth), [False] * len(detections)
    for i in sorted(range(len(detections)), key=lambda i: (-detections[i][1], detections[i][3], detections[i][2])):
        overlaps = [_iou(detections[i], t) if t[0] == detections[i][0] else 0.0 for t in free]
        if overlaps and max(overlaps) >= overlap:
            free.pop(overlaps.index(max(overlaps)))
            matched[i] = True
    return matched


COUNTS = "array<struct<class_id:int,truth:long,detections:long,matched:long>>"


def _compare(detections: pd.Series, truth: pd.Series) -> pd.Series:
    out = []
    for found, boxes in zip(detections, truth, strict=True):
        found = [(d["class_id"], d["score"], d["x1"], d["y1"], d["x2"], d["y2"]) for d in found if d is not None] if found is not None else []
        boxes = [(b["class_id"], 1.0, b["x1"], b["y1"], b["x2"], b["y2"]) for b in boxes] if boxes is not None else []
        rows = [(b[0], 1, 0, 0) for b in boxes] + [(d[0], 0, 1, int(m)) for d, m in zip(found, match_boxes(found, boxes), strict=True)]
        out.append([dict(zip(("class_id", "truth", "detections", "matched"), r, strict=True)) for r in rows])
    return pd.Series(out)


def detection_quality(detected: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per class: ``truth``, ``detections``, ``matched``, ``precision`` and ``recall``.

    ``detected`` has one row per frame (``video_id, frame_no, detections``). ``boxes`` of other frames
    don't count, nor do boxes without area; equal rows count once. A share without a divisor is null.
    """
    real = boxes.where("x2 > x1 and y2 > y1").select("video_id", "frame_no", *BOX).distinct()
    truth = real.groupBy("video_id", "frame_no").agg(F.collect_list(F.struct(*BOX)).alias("boxes"))
    frames = detected.select("video_id", "frame_no", "detections").join(truth, ["video_id", "frame_no"], "left")
    counts = frames.select(F.inline(F.pandas_udf(_compare, COUNTS)("detections", "boxes"))).groupBy("class_id")
    sums = counts.agg(*[F.sum(c).alias(c) for c in ("truth", "detections", "matched")])
    return sums.withColumns({
        "precision": F.try_divide("matched", "detections"),
        "recall": F.try_divide("matched", "truth"),
    })


def _box_colour(image: pd.DataFrame, x1: pd.Series, y1: pd.Series, x2: pd.Series, y2: pd.Series) -> pd.Series:
    """The median colour inside a box; null if the image is unreadable or the box outside it."""
    out = []
    for h, w, data, a, b, c, d in zip(image["height"], image["width"], image["data"], x1, y1, x2, y2, strict=True):
        inside = None
        if data is not None and len(data) == h * w * 3 > 0:
            inside = np.frombuffer(data, np.uint8).reshape(int(h), int(w), 3)[max(b, 0) : d, max(a, 0) : c].reshape(-1, 3)
        out.append(None if inside is None or not len(inside) else np.median(inside, axis=0))
    return pd.Series(out)


def class_colours(frames: DataFrame, boxes: DataFrame) -> dict[int, np.ndarray]:
    """The colour of each class in ``boxes``, from at most ``BOXES_PER_CLASS`` of them."""
    draw = F.xxhash64(*boxes.columns)
    some = boxes.distinct().withColumn("rank", F.row_number().over(Window.partitionBy("class_id").orderBy(draw))).where(F.col("rank") <= BOXES_PER_CLASS)
    colour = F.pandas_udf(_box_colour, "array<double>")("image", *BOX[1:]).alias("colour")
    seen = some.join(frames.select("video_id", "frame_no", "image"), ["video_id", "frame_no"]).select("class_id", colour)
    middle = seen.where("colour is not null").groupBy("class_id").agg(*[F.median(F.col("colour")[i]) for i in range(3)])
    return {row[0]: np.array(row[1:]) for row in middle.collect()}  # a row for each class


def colour_class_detector(colours: dict[int, np.ndarray], distance: float = COLOUR_DISTANCE, min_pixels: int = 4) -> Detector:
    """Objects are connected regions in the colour of a class; the score is the region's share of its box."""
    classes = sorted(colours)

    def detect(img: np.ndarray) -> Iterator[tuple[int, float, int, int, int, int]]:
        if not classes:
            return
        away = np.stack([np.linalg.norm(img - colours[c], axis=2) for c in classes])
        nearest = np.where(away.min(0) <= distance, away.argmin(0), -1)
        for i, class_id in enumerate(classes):
            for y1, x1, y2, x2, pixels, _ in _regions(nearest == i, img):
                if pixels >= min_pixels:
                    yield class_id, pixels / ((y2 - y1) * (x2 - x1)), x1, y1, x2, y2

    return detect


def in_span(frame_no: Column, fps: Column, start: int, end: int) -> Column:
    """Whether a frame lies in the seconds from ``start`` to ``end``."""
    return (frame_no / fps).between(start, end)
