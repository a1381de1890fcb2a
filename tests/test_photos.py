import math
import resource

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from orchard.operators import images as im
from orchard.plans import photos as P
from orchard.plans.expected_sql import expected_sql

from .helpers import assert_matches, duckdb_frame

SQL_CASES = [
    (P.photo_catalog_job, "photo_catalog", ["photo_id"]),
    (P.pet_labels_job, "pet_labels", ["photo_id"]),
    (P.scene_labels_job, "scene_labels", ["photo_id"]),
    (P.scene_class_distribution_job, "scene_class_distribution", ["label"]),
    (P.photo_sample_job, "photo_sample", ["photo_id"]),
]


@pytest.mark.parametrize("job,sql,key", SQL_CASES, ids=[c[1] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    assert_matches(job(spark, base), duckdb_frame(base, expected_sql(sql)), key=key)


def arr(image):
    return np.frombuffer(image.data, dtype=np.uint8).reshape(image.height, image.width, image.nChannels)


@pytest.fixture(scope="module")
def bgr(spark, sf01):
    return {r.photo_id: arr(r.image) for r in P.photos_to_bgr_job(spark, sf01).collect()}


def by_id(df):
    return {r.photo_id: r for r in df.collect()}


def test_to_bgr_matches_numpy(spark, sf01, bgr):
    raw = spark.read.parquet(f"{sf01}/photos.parquet").collect()
    seen = 0
    for r in raw:
        img = r.image
        ok = img.height > 0 and img.width > 0 and img.nChannels in (1, 3, 4) and len(img.data) == img.height * img.width * img.nChannels
        if not ok:
            assert r.photo_id not in bgr
            continue
        a = arr(img)
        want = {1: np.repeat(a, 3, axis=2), 3: a, 4: a[..., :3]}[img.nChannels]
        assert np.array_equal(bgr[r.photo_id], want)
        seen += 1
    assert seen == len(bgr)


def test_grey_and_alpha_conversion(spark):
    # Two tiny made-up images: one grey 1x2, one with alpha 1x1.
    rows = [
        (1, ("g", 1, 2, 1, 0, bytes([7, 9]))),
        (2, ("a", 1, 1, 4, 24, bytes([1, 2, 3, 4]))),
        (3, ("bad", -1, -1, -1, -1, b"")),
    ]
    df = spark.createDataFrame(rows, f"photo_id long, image {im.IMAGE_TYPE.simpleString()}")
    out = by_id(im.readable_bgr(df))
    assert out[1].image.data == bytes([7, 7, 7, 9, 9, 9]) and out[2].image.data == bytes([1, 2, 3])
    assert 3 not in out and out[1].image.mode == 16


def ref_resize(a, oh, ow):
    h, w = a.shape[:2]
    out = np.zeros((oh, ow, 3), dtype=np.uint8)
    for i in range(oh):
        y = min(max((i + 0.5) * h / oh - 0.5, 0), h - 1)
        y0 = int(math.floor(y)); y1 = min(y0 + 1, h - 1); fy = y - y0
        for j in range(ow):
            x = min(max((j + 0.5) * w / ow - 0.5, 0), w - 1)
            x0 = int(math.floor(x)); x1 = min(x0 + 1, w - 1); fx = x - x0
            for c in range(3):
                v = (a[y0, x0, c] * (1 - fx) + a[y0, x1, c] * fx) * (1 - fy) + (a[y1, x0, c] * (1 - fx) + a[y1, x1, c] * fx) * fy
                out[i, j, c] = min(255, max(0, math.floor(v + 0.5)))
    return out


def test_resize_matches_formula(spark, sf01, bgr):
    bgr_df = im.readable_bgr(spark.read.parquet(f"{sf01}/photos.parquet")).where("photo_id < 12")
    out = by_id(P.resized(bgr_df, 13, 17))
    for pid, r in out.items():
        got = arr(r.image).astype(int)
        want = ref_resize(bgr[pid], 13, 17).astype(int)
        assert np.abs(got - want).max() <= 1


def test_aspect_scale_sizes(spark, sf01, bgr):
    out = by_id(P.image_aspect_scale_job(spark, sf01))
    for pid, r in out.items():
        h, w = bgr[pid].shape[:2]
        scale = min(200 / min(h, w), 3000 / max(h, w))
        assert (r.height, r.width) == (math.floor(h * scale + 0.5), math.floor(w * scale + 0.5))


def test_crops_fill_flip(spark, sf01, bgr):
    cc = by_id(P.image_center_crop_job(spark, sf01))
    fc = by_id(P.fixed_cropped(im.readable_bgr(spark.read.parquet(f"{sf01}/photos.parquet")), 2, 3, 9, 30))
    fl = by_id(P.image_fill_job(spark, sf01))
    hf = by_id(P.image_hflip_job(spark, sf01))
    for pid, a in bgr.items():
        h, w = a.shape[:2]
        ch, cw = min(200, h), min(200, w)
        y0, x0 = (h - ch) // 2, (w - cw) // 2
        assert np.array_equal(arr(cc[pid].image), a[y0 : y0 + ch, x0 : x0 + cw])
        assert np.array_equal(arr(fc[pid].image), a[3:30, 2:9])
        want = a.copy()
        want[: int(0.5 * h), : int(0.5 * w)] = 255
        assert np.array_equal(arr(fl[pid].image), want)
        assert np.array_equal(arr(hf[pid].image), a[:, ::-1])


def test_hflip_twice_is_identity(spark, sf01):
    once = P.flipped(im.readable_bgr(spark.read.parquet(f"{sf01}/photos.parquet")))
    twice = P.flipped(once.select("photo_id", "image"))
    base = by_id(P.photos_to_bgr_job(spark, sf01))
    for pid, r in by_id(twice).items():
        assert r.image == base[pid].image


def test_fixed_crop_drops_empty_boxes(spark, sf01):
    bgr_df = im.readable_bgr(spark.read.parquet(f"{sf01}/photos.parquet"))
    assert P.fixed_cropped(bgr_df, 5000, 5000, 6000, 6000).count() == 0
    frac = by_id(P.fixed_cropped(bgr_df, 0.25, 0.25, 0.75, 0.5, normalized=True))
    for r in frac.values():
        assert r.height > 0 and r.width > 0


def test_brightness_law(spark, sf01, bgr):
    out = by_id(P.image_brightness_job(spark, sf01))
    for pid, r in out.items():
        a, b = bgr[pid].astype(float), arr(r.image).astype(float)
        inside = (b > 0) & (b < 255)
        deltas = b[inside] - a[inside]
        if deltas.size:
            assert deltas.max() - deltas.min() <= 1 and -1 <= deltas.min() and deltas.max() <= 32


def test_brightness_zero_range_is_identity(spark, sf01):
    bgr_df = im.readable_bgr(spark.read.parquet(f"{sf01}/photos.parquet"))
    base = by_id(bgr_df)
    for pid, r in by_id(P.brightened(bgr_df, 0.0, 0.0)).items():
        assert r.image.data == base[pid].image.data


def test_hue_and_saturation_laws(spark, sf01, bgr):
    for job in (P.image_hue_job, P.image_saturation_job):
        for pid, r in by_id(job(spark, sf01)).items():
            a, b = bgr[pid].astype(int), arr(r.image).astype(int)
            grey = (a[..., 0] == a[..., 1]) & (a[..., 1] == a[..., 2])
            assert np.abs(b[grey] - a[grey]).max(initial=0) <= 1
            assert np.abs(b.max(axis=2) - a.max(axis=2)).max() <= 1


def test_channel_order_is_one_permutation(spark, sf01, bgr):
    counts = {}
    for pid, r in by_id(P.image_channel_order_job(spark, sf01)).items():
        a, b = bgr[pid], arr(r.image)
        perms = [p for p in [(0, 1, 2), (0, 2, 1), (1, 0, 2), (1, 2, 0), (2, 0, 1), (2, 1, 0)] if np.array_equal(a[..., list(p)], b)]
        assert perms
        counts[perms[0]] = counts.get(perms[0], 0) + 1
    assert len(counts) >= 4


def test_expand_and_random_crop_laws(spark, sf01, bgr):
    for pid, r in by_id(P.image_expand_job(spark, sf01)).items():
        a, b = bgr[pid], arr(r.image)
        h, w = a.shape[:2]
        assert h <= r.height < 2 * h and w <= r.width < 2 * w
        fill = np.array([104, 117, 123], dtype=np.uint8)
        found = False
        for y in range(r.height - h + 1):
            for x in range(r.width - w + 1):
                if np.array_equal(b[y : y + h, x : x + w], a):
                    rest = b.copy()
                    rest[y : y + h, x : x + w] = fill
                    found = bool((rest == fill).all())
                    break
            if found:
                break
        assert found
    for pid, r in by_id(P.image_random_crop_job(spark, sf01)).items():
        a, b = bgr[pid], arr(r.image)
        assert any(
            np.array_equal(a[y : y + r.height, x : x + r.width], b)
            for y in range(a.shape[0] - r.height + 1)
            for x in range(a.shape[1] - r.width + 1)
        )


def test_random_aspect_scale_picks_a_listed_size(spark, sf01, bgr):
    for pid, r in by_id(P.image_random_aspect_scale_job(spark, sf01)).items():
        h, w = bgr[pid].shape[:2]
        options = []
        for s in (100, 300):
            scale = min(s / min(h, w), 3000 / max(h, w))
            options.append((math.floor(h * scale + 0.5), math.floor(w * scale + 0.5)))
        assert (r.height, r.width) in options


def test_tensors_and_arrays(spark, sf01, bgr):
    t = by_id(P.image_to_tensor_job(spark, sf01))
    pa = by_id(P.image_pixel_arrays_job(spark, sf01))
    cn = by_id(P.image_channel_normalize_job(spark, sf01))
    for pid, a in bgr.items():
        h, w = a.shape[:2]
        chw = np.transpose(a, (2, 0, 1)).ravel()
        assert list(t[pid].shape) == [3, h, w] and np.array_equal(np.array(t[pid].data), chw.astype(np.float32))
        assert list(pa[pid].shape) == [3, h, w] and np.array_equal(np.array(pa[pid].pixels), chw)
        want = (a.astype(np.float64) - np.array([104, 117, 123])).ravel()
        assert np.allclose(np.array(cn[pid].pixels), want)


def test_preprocess_chain_equals_steps(spark, sf01):
    bgr_df = im.readable_bgr(spark.read.parquet(f"{sf01}/photos.parquet")).where("photo_id < 20")
    chain = by_id(bgr_df.select("photo_id", im.preprocess_tensor(F.col("image")).alias("t")))
    steps = P.center_cropped(P.resized(bgr_df, 256, 256).select("photo_id", "image"), 224, 224)
    stepped = by_id(steps.select("photo_id", im.channel_normalize(F.col("image")).alias("p")))
    for pid, r in chain.items():
        assert list(r.t.shape) == [3, 224, 224]
        hwc = np.array(stepped[pid].p, dtype=np.float32).reshape(224, 224, 3)
        assert np.array_equal(np.array(r.t.data, dtype=np.float32), np.transpose(hwc, (2, 0, 1)).ravel())


def test_pixel_normalize_sums_to_zero_per_size(spark, sf01, bgr):
    out = by_id(P.image_pixel_normalize_job(spark, sf01))
    sizes = {}
    for pid, r in out.items():
        sizes.setdefault((r.height, r.width), []).append(np.array(r.pixels))
    for group in sizes.values():
        total = np.sum(group, axis=0)
        assert np.abs(total).max() <= 1e-6 * len(group)
        if len(group) == 1:
            assert np.abs(group[0]).max() == 0


def test_pixel_normalize_mean_of_a_shared_size(spark):
    # Three made-up 1x1 images of the same size and one of another size.
    rows = [(i, ("o", 1, 1, 3, 16, bytes(v))) for i, v in enumerate([[0, 0, 0], [3, 6, 9], [6, 12, 30]])]
    rows.append((9, ("o", 1, 2, 3, 16, bytes([1, 2, 3, 4, 5, 6]))))
    df = spark.createDataFrame(rows, f"photo_id long, image {im.IMAGE_TYPE.simpleString()}")
    out = by_id(P.pixel_normalized(df))
    assert list(out[0].pixels) == [-3.0, -6.0, -13.0] and list(out[9].pixels) == [0.0] * 6


def test_write_image_table_round_trip(spark, sf01):
    back = by_id(P.write_image_table_job(spark, sf01))
    flipped = by_id(P.image_hflip_job(spark, sf01))
    assert back.keys() == flipped.keys()
    for pid in back:
        assert back[pid] == flipped[pid]


def test_sample_laws(spark, sf01):
    photos = spark.read.parquet(f"{sf01}/photos.parquet")
    small = {r.photo_id for r in P.sample_photos(photos, 0.3).collect()}
    big = {r.photo_id for r in P.sample_photos(photos.repartition(5), 0.4).collect()}
    assert small <= big
    n = photos.count()
    assert abs(len(big) - 0.4 * n) <= 4 * math.sqrt(0.24 * n)


def test_augmentation_batch_stores_every_transform(spark, odd):
    stored = P.image_augmentation_batch_job(spark, odd)
    photos = P.photos_to_bgr_job(spark, odd).count()
    counts = {r.transform: (r.images, r.pixels) for r in stored.groupBy("transform").agg(F.count("image").alias("images"), F.count("pixels").alias("pixels")).collect()}
    assert len(counts) == 16 and set(counts) == set(P.AUGMENTATIONS)
    assert counts["channel_normalize"] == counts["pixel_normalize"] == (0, photos)
    assert counts["hflip"] == counts["color_jitter"] == (photos, 0)


def test_color_jitter_keeps_sizes_and_repeats_itself(spark, odd):
    before = {r.photo_id: r.image for r in P.photos_to_bgr_job(spark, odd).collect()}
    first, again = ({r.photo_id: r.image for r in P.image_color_jitter_job(spark, odd).collect()} for _ in range(2))
    assert first == again and first.keys() == before.keys()
    assert all((a.height, a.width, len(a.data)) == (first[i].height, first[i].width, len(first[i].data)) for i, a in before.items())
    assert any(a.data != first[i].data for i, a in before.items())


def _large_result(img, p=None):
    """A large image whose first byte of pixel 0 and of pixel 1 hold the task's peak memory."""
    out = np.zeros((1000, 1000, 3), np.uint8)
    out[0, :2, 0] = divmod(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss >> 14, 256)  # in 16 MB
    return out


RESULTS = {
    "images": (lambda i: im.map_images(i, _large_result)["data"], "256 * ascii(substr(x, 1, 1)) + conv(hex(substr(x, 4, 1)), 16, 10)"),
    "values": (lambda i: im.map_image_values(i, _large_result, T.IntegerType()), "256 * x[0] + x[3]"),
    "tensors": (lambda i: im.map_image_tensors(i, _large_result)["data"], "256 * x[0] + x[3]"),
}


@pytest.mark.parametrize("kind", RESULTS)
def test_memory_does_not_grow_with_the_images_of_a_batch(spark, kind):
    make, peak = RESULTS[kind]
    image = F.expr("named_struct('origin', 'a', 'height', 1, 'width', 1, 'nChannels', 3, 'mode', 16, 'data', unhex('010203'))")
    n = 300 if kind == "images" else 80
    results = spark.range(0, n, 1, 1).select(make(image).alias("x"))
    seen = results.select(F.expr(peak).alias("peak")).agg(F.count("peak"), (F.max("peak") - F.min("peak")) * 16).first()
    assert seen[0] == n and seen[1] < 400
