import numpy as np
import pytest

from orchard.operators.detection_quality import colour_class_detector, detection_quality, match_boxes
from orchard.plans import video


def test_higher_scores_choose_first_and_boxes_are_taken_once():
    truth = [(1, 1.0, 0, 0, 10, 10), (1, 1.0, 0, 4, 10, 14), (2, 1.0, 0, 0, 10, 10)]
    found = [(1, 0.5, 0, 0, 10, 10), (1, 0.9, 0, 1, 10, 11), (1, 0.8, 0, 0, 10, 10), (3, 0.9, 0, 0, 10, 10), (2, 0.4, 6, 0, 16, 10)]
    # The second takes the first box; the third is left with the other, which it overlaps too little; so is the first.
    assert match_boxes(found, truth) == [False, True, False, False, False]
    assert match_boxes(found[:1], truth) == [True] and match_boxes([], truth) == []


def test_counts_per_class(spark):
    """Made-up boxes: a repeated row, one without area, one on a frame that wasn't sampled, a frame without truth."""
    box = "video_id long, frame_no long, class_id int, x1 int, y1 int, x2 int, y2 int"
    boxes = spark.createDataFrame([(1, 5, 1, 0, 0, 4, 4)] * 2 + [(1, 5, 1, 8, 8, 8, 9), (1, 6, 1, 0, 0, 4, 4), (1, 9, 1, 0, 0, 4, 4), (1, 5, 4, 0, 0, 2, 2)], box)
    seen = [(1, 5, [(1, 0.9, 0, 0, 4, 3), (2, 0.9, 0, 0, 4, 4)]), (1, 6, []), (1, 7, [(1, 0.9, 0, 0, 4, 4)]), (1, 8, None)]
    detected = spark.createDataFrame(seen, "video_id long, frame_no long, detections array<struct<class_id:int,score:double,x1:int,y1:int,x2:int,y2:int>>")
    assert sorted(map(tuple, detection_quality(detected, boxes).collect())) == [(1, 2, 2, 1, 0.5, 0.5), (2, 0, 1, 0, 0.0, None), (4, 1, 0, 0, None, 0.0)]


def test_colour_detector_finds_touching_objects():
    img = np.full((20, 20, 3), 40, np.uint8)
    img[2:8, 2:8], img[2:8, 8:12] = (200, 90, 90), (90, 200, 90)
    found = list(colour_class_detector({7: np.array([200, 90, 90]), 3: np.array([92, 199, 90])})(img))
    assert found == [(3, 1.0, 8, 2, 12, 8), (7, 1.0, 2, 2, 8, 8)]
    assert list(colour_class_detector({})(img)) == []


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_most_annotated_boxes_are_found(spark, request, which):
    base = request.getfixturevalue(which)
    rows = video.detector_evaluation_job(spark, base).collect()
    assert rows and all(r.matched <= min(r.truth, r.detections) for r in rows)
    assert len({r.class_id for r in rows}) == len(rows)
    assert 2 * sum(r.matched for r in rows) >= sum(r.truth for r in rows)
    boxes = spark.read.parquet(f"{base}/frame_boxes.parquet").where("x2 > x1 and y2 > y1").distinct()
    frames = video.sample_frames(spark.read.parquet(f"{base}/videos.parquet"), spark.read.parquet(f"{base}/video_frames.parquet"))
    truth = frames.select("video_id", "frame_no").distinct().join(boxes, ["video_id", "frame_no"]).count()
    assert sum(r.truth for r in rows) == truth
    print([tuple(r) for r in rows])
