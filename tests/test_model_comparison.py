"""The recommender with its matrix-factorisation branch, the worth of recommendations, and photo splits."""

import pytest
from orchard.plans import photos
from orchard.plans.ratings import clean_ratings_from, split_ratings


def test_copies_of_a_picture_stay_on_one_side(spark):
    rows = [(i, (2, 1 + i % 2, bytes([i // 4, 7, 7]))) for i in range(1000)]
    bgr = spark.createDataFrame(rows, "photo_id long, image struct<height:int,width:int,data:binary>")
    got = {r.photo_id: r for r in photos.split_pictures(bgr).collect()}
    first, count = {}, {}
    for i, picture in rows:
        first.setdefault(picture, i)
        count[picture] = count.get(picture, 0) + 1
    assert {i: (r.picture_id, r.copies) for i, r in got.items()} == {i: (first[p], count[p]) for i, p in rows}
    assert all(r.split == got[r.picture_id].split for r in got.values())
    held = sum(got[i].split == "holdout" for i in first.values())
    assert abs(held - 0.1 * len(first)) <= 4 * (0.09 * len(first)) ** 0.5
    fewer = photos.split_pictures(bgr.where("photo_id % 3 = 0")).collect()
    assert all(r.split == got[r.photo_id].split for r in fewer)


def test_every_readable_photo_has_a_side(spark, sf001):
    got = photos.leak_free_photo_split_job(spark, sf001)
    assert got.columns == ["photo_id", "picture_id", "copies", "split"]
    assert got.count() == photos.photo_catalog_job(spark, sf001).where("readable").count()
