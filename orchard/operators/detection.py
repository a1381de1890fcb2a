"""Object detection over image tables.

``detect_objects`` runs a detector on every image and returns one array of detections per
row: ``array<struct<class_id, score, x1, y1, x2, y2>>``. A detector is any callable from a
``(height, width, 3)`` uint8 BGR array to rows ``(class_id, score, x1, y1, x2, y2)``; it is
built once per Python worker from a factory, so a model file is loaded once per worker and
not once per row. Low scores are dropped and overlapping boxes of one class are reduced by
non-maximum suppression in the same pass.

``colour_region_detector`` is a small rule-based detector for dark scenes with bright
coloured objects: connected regions of bright pixels become boxes, and the region's hue
picks a class. It is the default when no trained detector is supplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DETECTION_TYPE = T.StructType(
    [
        T.StructField("class_id", T.IntegerType(), True),
        T.StructField("score", T.DoubleType(), True),
        T.StructField("x1", T.IntegerType(), True),
        T.StructField("y1", T.IntegerType(), True),
        T.StructField("x2", T.IntegerType(), True),
        T.StructField("y2", T.IntegerType(), True),
    ]
)
DETECTIONS_TYPE = T.ArrayType(DETECTION_TYPE)

Detector = Callable[[np.ndarray], Sequence[tuple[int, float, int, int, int, int]]]


def _regions(mask: np.ndarray, img: np.ndarray) -> Iterator[tuple[int, int, int, int, int, np.ndarray]]:
    """Connected 4-neighbour regions of a boolean mask: (y1, x1, y2, x2, pixels, mean colour).

    Works on runs of set pixels in a row. Runs that touch in neighbouring rows take the smaller
    of their labels until all agree.
    """
    stride = mask.shape[1] + 1  # a gap after each row keeps its last run apart from the next row
    edges = np.diff(np.pad(mask, ((0, 0), (1, 1))).astype(np.int8)).ravel()
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return
    first = np.searchsorted(ends, starts + stride, "right")
    touching = np.searchsorted(starts, ends + stride, "left") - first
    above = np.repeat(np.arange(len(starts)), touching)
    below = np.arange(len(above)) + np.repeat(first - np.cumsum(touching) + touching, touching)
    labels = np.arange(len(starts))
    while (labels[above] != labels[below]).any():
        a, b = labels[above], labels[below]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels = labels[labels]

    order = np.argsort(labels, kind="stable")
    groups = np.flatnonzero(np.diff(labels[order], prepend=-1))
    sizes = ends - starts
    colours = np.add.reduceat(img[mask].astype(np.float64), np.cumsum(sizes) - sizes)
    pixels = np.add.reduceat(sizes[order], groups)
    means = np.add.reduceat(colours[order], groups) / pixels[:, None]
    rows = starts[order] // stride
    y1, y2 = np.minimum.reduceat(rows, groups), np.maximum.reduceat(rows, groups) + 1
    x1 = np.minimum.reduceat(starts[order] % stride, groups)
    x2 = np.maximum.reduceat(ends[order] % stride, groups)
    yield from zip(y1.tolist(), x1.tolist(), y2.tolist(), x2.tolist(), pixels.tolist(), means, strict=True)


def colour_region_detector(brightness: int = 80, min_pixels: int = 4, classes: int = 20) -> Detector:
    """Bright regions as objects; the hue of the region's mean colour, cut into ``classes``
    equal sectors, gives class ids 1..classes; score is the region's fill of its box."""

    def detect(img: np.ndarray):
        mask = img.max(axis=2) >= brightness
        found = []
        for y1, x1, y2, x2, pixels, colour in _regions(mask, img):
            if pixels < min_pixels:
                continue
            b, g, r = colour / 255.0
            mx, mn = max(r, g, b), min(r, g, b)
            d = mx - mn
            if d == 0:
                hue = 0.0
            elif mx == r:
                hue = 60.0 * (((g - b) / d) % 6)
            elif mx == g:
                hue = 60.0 * ((b - r) / d + 2)
            else:
                hue = 60.0 * ((r - g) / d + 4)
            class_id = 1 + int(hue // (360.0 / classes)) % classes
            score = pixels / float((y2 - y1) * (x2 - x1))
            found.append((class_id, score, x1, y1, x2, y2))
        return found

    return detect


def _iou(a, b) -> float:
    ix = max(0, min(a[4], b[4]) - max(a[2], b[2]))
    iy = max(0, min(a[5], b[5]) - max(a[3], b[3]))
    inter = ix * iy
    area = (a[4] - a[2]) * (a[5] - a[3]) + (b[4] - b[2]) * (b[5] - b[3]) - inter
    return inter / area if area > 0 else 0.0


def suppress(dets, min_score: float, max_overlap: float):
    """Drop scores below ``min_score``; per class keep the best box of each overlapping set."""
    kept = []
    for d in sorted((d for d in dets if d[1] >= min_score), key=lambda d: (-d[1], d[2], d[3])):
        if all(k[0] != d[0] or _iou(k, d) <= max_overlap for k in kept):
            kept.append(d)
    return kept


def detect_objects(
    image: Column,
    detector_factory: Callable[[], Detector] = colour_region_detector,
    min_score: float = 0.3,
    max_overlap: float = 0.45,
) -> Column:
    """Detections for every image as an array column (empty for unreadable images)."""

    @F.pandas_udf(DETECTIONS_TYPE)
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        detector = detector_factory()
        for img in batches:
            out = []
            for h, w, c, d in zip(img["height"], img["width"], img["nChannels"], img["data"]):
                if d is None or pd.isna(h) or h <= 0 or w <= 0 or c != 3 or len(d) != h * w * 3:
                    out.append([])
                    continue
                arr = np.frombuffer(d, dtype=np.uint8).reshape(int(h), int(w), 3)
                dets = suppress(detector(arr), min_score, max_overlap)
                out.append(
                    [
                        {"class_id": int(k), "score": float(s), "x1": int(a), "y1": int(b), "x2": int(c2), "y2": int(d2)}
                        for k, s, a, b, c2, d2 in dets
                    ]
                )
            yield pd.Series(out)

    return run.asNondeterministic()(image)


# Outline colours (B, G, R) cycled by class id when drawing boxes.
OUTLINE_COLOURS = ((0, 255, 0), (0, 0, 255), (255, 0, 0), (0, 255, 255), (255, 0, 255), (255, 255, 0))


def draw_boxes(image: Column, detections: Column) -> Column:
    """The image with a one-pixel outline drawn around every detected box."""
    from orchard.sources.tables import IMAGE_TYPE

    @F.pandas_udf(IMAGE_TYPE)
    def run(img: pd.DataFrame, dets: pd.Series) -> pd.DataFrame:
        datas = []
        for h, w, d, ds in zip(img["height"], img["width"], img["data"], dets):
            if d is None or pd.isna(h) or h <= 0 or w <= 0 or len(d) != h * w * 3:
                datas.append(d)
                continue
            arr = np.frombuffer(d, dtype=np.uint8).reshape(int(h), int(w), 3).copy()
            for det in ds if ds is not None else []:
                colour = OUTLINE_COLOURS[int(det["class_id"]) % len(OUTLINE_COLOURS)]
                x1, y1 = max(0, int(det["x1"])), max(0, int(det["y1"]))
                x2, y2 = min(int(w), int(det["x2"])) - 1, min(int(h), int(det["y2"])) - 1
                if x2 < x1 or y2 < y1:
                    continue
                arr[y1, x1 : x2 + 1] = colour
                arr[y2, x1 : x2 + 1] = colour
                arr[y1 : y2 + 1, x1] = colour
                arr[y1 : y2 + 1, x2] = colour
            datas.append(arr.tobytes())
        return pd.DataFrame(
            {
                "origin": img["origin"],
                "height": img["height"],
                "width": img["width"],
                "nChannels": img["nChannels"],
                "mode": img["mode"],
                "data": datas,
            }
        )

    return run.asNondeterministic()(image, detections)
