import numpy as np
import pytest
from pyspark.errors import PythonException

from orchard.operators import image_steps as steps
from orchard.plans import photos as P

#: Each step beside the single transform that it must equal.
PAIRS = [
    (steps.resize(40, 30), lambda b: P.resized(b, 40, 30)), (steps.center_crop(20, 15), lambda b: P.center_cropped(b, 20, 15)),
    (steps.fixed_crop(0.1, 0.2, 0.9, 0.8, True), lambda b: P.fixed_cropped(b, 0.1, 0.2, 0.9, 0.8, True)), (steps.fixed_crop(20, 3, 30, 90), lambda b: P.fixed_cropped(b, 20, 3, 30, 90)),
    (steps.fill(), P.filled), (steps.hflip(), P.flipped), (steps.aspect_scale(50, 70), lambda b: P.aspect_scaled(b, 50, 70)),
    (steps.random_aspect_scale((20, 30, 50)), lambda b: P.random_aspect_scaled(b, (20, 30, 50))), (steps.random_crop(15, 12, seed=4), lambda b: P.random_cropped(b, 15, 12, 4)),
    (steps.expand(), P.expanded), (steps.brightness(), P.brightened), (steps.hue(), P.hue_rotated), (steps.saturation(), P.saturated),
    (steps.channel_order(), P.channel_shuffled), (steps.color_jitter(), P.color_jittered),
]


@pytest.fixture(scope="module")
def bgr(spark, sf001):
    return P.photos_to_bgr_job(spark, sf001).cache()


def images(df):
    return {r.photo_id: (r.height, r.width, r.image.origin, bytes(r.image.data)) for r in df.collect()}


@pytest.mark.parametrize("step,single", PAIRS, ids=[f"{i}-{s.name}" for i, (s, _) in enumerate(PAIRS)])
def test_step_equals_its_transform(bgr, step, single):
    assert images(P.stepped(bgr, [step])) == images(single(bgr))


def test_chain_equals_steps_one_after_another(bgr):
    chain = [steps.random_crop(18, 14), steps.brightness(), np.flipud, steps.expand(seed=3), steps.resize(9, 9)]
    one_by_one = bgr
    for step in chain:
        one_by_one = P.stepped(one_by_one, [step]).select("photo_id", "image")
    assert images(P.stepped(bgr, chain)) == images(P.stepped(one_by_one, []))
    assert {i: v[3] for i, v in images(P.stepped(bgr, [])).items()} == {r.photo_id: bytes(r.image.data) for r in bgr.collect()}


def test_registered_chain_blackens_the_top_right(spark, sf001, bgr):
    whole = {r.photo_id: np.frombuffer(r.image.data, np.uint8).reshape(r.image.height, r.image.width, 3) for r in bgr.collect()}
    rows = P.image_step_chain_job(spark, sf001).collect()
    assert {r.photo_id for r in rows} == set(whole)
    for r in rows:
        want = whole[r.photo_id].copy()
        want[: r.height // 2, : r.width // 2] = 255
        got = np.frombuffer(r.image.data, np.uint8).reshape(r.height, r.width, 3)
        assert np.array_equal(got, 255 - want[:, ::-1]) and not got[: r.height // 2, r.width - r.width // 2 :].any()
        assert (r.image.nChannels, r.image.mode) == (3, 16)


def test_own_steps_may_work_in_place_and_must_return_bytes(bgr):
    def blank(pixels):
        pixels[:] = 7
        return pixels

    assert all(set(v[3]) == {7} for v in images(P.stepped(bgr, [blank])).values())
    with pytest.raises(PythonException, match="must return an array of bytes"):
        P.stepped(bgr, [lambda pixels: pixels / 2]).collect()
