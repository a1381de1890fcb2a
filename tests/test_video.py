import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.operators.detection import _regions, detect_objects, draw_boxes
from orchard.plans import video as V
from orchard.plans.expected_sql import expected_sql
from orchard.sources.tables import IMAGE_TYPE

from .helpers import assert_matches, duckdb_frame

SQL_CASES = [
    (V.frame_sampling_job, "frame_sampling", ["video_id", "tick"]),
    (V.clip_assembly_job, "clip_assembly", ["video_id", "seq"]),
    (V.video_inventory_job, "video_inventory", ["video_id"]),
]


@pytest.mark.parametrize("job,sql,key", SQL_CASES, ids=[c[1] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    assert_matches(job(spark, base), duckdb_frame(base, expected_sql(sql)), key=key)


def test_tick_to_frame_is_exact(spark):
    videos = spark.createDataFrame([(1, 25.0), (2, 29.97), (3, 24.0)], "video_id long, fps double")
    got = {(r.video_id, r.tick): r.frame_no for r in V.sample_ticks(videos).collect()}
    assert got[(1, 1)] == 205 and got[(1, 0)] == 200
    assert got[(2, 0)] == 239 and got[(2, 49)] == int((40 + 49) * 29.97 / 5)
    assert got[(3, 49)] == (40 + 49) * 24 // 5


def _frame(boxes, h=24, w=32):
    # A made-up dark frame with bright rectangles, each (x1, y1, x2, y2, (b, g, r)).
    img = np.full((h, w, 3), 10, dtype=np.uint8)
    for x1, y1, x2, y2, colour in boxes:
        img[y1:y2, x1:x2] = colour
    return img


def test_detector_finds_planted_boxes(spark):
    frames = [
        _frame([(2, 3, 8, 9, (0, 0, 255)), (20, 10, 30, 20, (255, 0, 0))]),
        _frame([]),
    ]
    rows = [(i, ("f", 24, 32, 3, 16, f.tobytes())) for i, f in enumerate(frames)]
    df = spark.createDataFrame(rows, f"id long, image {IMAGE_TYPE.simpleString()}")
    out = {r.id: r for r in df.select("id", detect_objects(F.col("image")).alias("d")).collect()}
    boxes = sorted((d.x1, d.y1, d.x2, d.y2) for d in out[0].d)
    assert boxes == [(2, 3, 8, 9), (20, 10, 30, 20)]
    assert len({d.class_id for d in out[0].d}) == 2 and out[1].d == []
    from orchard.operators.detection import OUTLINE_COLOURS

    drawn = df.select("id", draw_boxes(F.col("image"), detect_objects(F.col("image"))).alias("img")).where("id = 0").first()
    arr = np.frombuffer(drawn.img.data, dtype=np.uint8).reshape(24, 32, 3)
    for d in out[0].d:
        colour = OUTLINE_COLOURS[d.class_id % len(OUTLINE_COLOURS)]
        assert tuple(arr[d.y1, d.x1]) == colour and tuple(arr[d.y2 - 1, d.x2 - 1]) == colour
    assert np.array_equal(arr[0, 0], frames[0][0, 0]) and np.array_equal(arr[15, 15], frames[0][15, 15])


def test_regions_match_a_flood_fill():
    rng = np.random.default_rng(5)
    for density in (0.0, 0.3, 0.6, 1.0):
        mask = rng.random((13, 17)) < density
        img = rng.integers(0, 256, (13, 17, 3), dtype=np.uint8)
        want, left = [], {(int(y), int(x)) for y, x in zip(*np.nonzero(mask))}
        while left:
            todo, members = [left.pop()], []
            while todo:
                y, x = todo.pop()
                members.append((y, x))
                near = {(y + 1, x), (y - 1, x), (y, x + 1), (y, x - 1)} & left
                left -= near
                todo += near
            ys, xs = map(np.array, zip(*members))
            want.append((ys.min(), xs.min(), ys.max() + 1, xs.max() + 1, len(members), *img[ys, xs].mean(axis=0).round(6)))
        got = [(*r[:5], *r[5].round(6)) for r in _regions(mask, img)]
        assert sorted(got) == sorted(want)


def test_supplied_detector_names_the_objects(spark, sf01):
    clip = V.video_object_detection_job(spark, sf01, lambda: lambda img: [(1, 0.9, 0, 0, 5, 5)])
    assert all([o.class_id for o in r.objects] == [1] for r in clip.select("objects").collect())


def test_annotated_clip_is_in_order(spark, sf01):
    clip = V.video_object_detection_job(spark, sf01).orderBy("video_id", "seq").collect()
    assert [r.seq for r in clip] == list(range(1, len(clip) + 1))
    assert all(abs(r.t_out - (r.seq - 1) / 5) < 1e-9 for r in clip)
    assert any(len(r.objects) > 0 for r in clip)


def test_labels_of_a_large_map_and_unmapped_classes(spark):
    labels = spark.range(10_001).selectExpr("cast(id as int) as class_id", "concat('c', id) as class_name")
    found = V.label_detections(spark.createDataFrame([(1, 10_000), (2, 20_000), (3, None)], "n long, class_id int"), labels)
    assert {r["n"]: r["class_name"] for r in found.collect()} == {1: "c10000", 2: None, 3: None}


def test_frame_numbers_follow_the_exact_rate(spark):
    ticks = V.sample_ticks(spark.createDataFrame([(1, 29.99999)], "video_id long, fps double"))
    assert ticks.where("tick = 0").first()["frame_no"] == 239


def test_timeline_spans_first_to_last_sight(spark):
    rows = [(1, 3, 1, "cat", 0.5, 3.0), (1, 3, 1, "cat", 0.7, 3.0), (1, 9, 1, "cat", 0.6, 9.0), (1, 4, 2, "dog", 0.9, 4.0)]
    objects = spark.createDataFrame(rows, "video_id long, tick int, class_id int, class_name string, score double, t_sec double")
    assert sorted(map(tuple, V.appearance_timeline(objects).collect())) == [(1, 1, "cat", 3.0, 9.0, 2, 0.7), (1, 2, "dog", 4.0, 4.0, 1, 0.9)]
