import numpy as np
import pytest

from orchard.operators.networks import LayeredNetwork, model_file
from orchard.plans import photos as P


@pytest.fixture(scope="module")
def tensors(spark, sf001):
    return {r.photo_id: np.array(r.data, np.float64).reshape(r.shape) for r in P.image_preprocess_tensors_job(spark, sf001).collect()}


def test_cell_means_and_their_mean(spark, sf001, tensors):
    pool = P.supplied_model_features_job(spark, sf001).collect()
    score = {r.photo_id: r for r in P.supplied_model_features_job(spark, sf001, layer="score").collect()}
    assert {r.photo_id for r in pool} == set(tensors) == set(score)
    for r in pool:
        x = tensors[r.photo_id]
        want = np.array([[[x[c, i * 32 : i * 32 + 32, j * 32 : j * 32 + 32].mean() for j in range(7)] for i in range(7)] for c in range(3)])
        assert r.layer == "pool" and r.shape == [3, 7, 7] and np.allclose(r.data, want.ravel(), atol=1e-3)
        assert score[r.photo_id].shape == [3] and np.allclose(score[r.photo_id].data, x.mean((1, 2)), atol=1e-3)


def test_unknown_layer_is_an_error(spark, sf001):
    with pytest.raises(ValueError, match="no layer deep; it has pool, score"):
        P.supplied_model_features_job(spark, sf001, layer="deep")


def field(number, value):
    """One field of a protocol buffer: a whole number, or text, bytes or a message."""
    def whole(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + whole(n >> 7)

    if isinstance(value, int):
        return whole(number << 3) + whole(value)
    value = value.encode() if isinstance(value, str) else value
    return whole(number << 3 | 2) + whole(len(value)) + value


def pooling_model():
    """A made-up ONNX model: mean colours of cells (pool), and the mean of those (score)."""
    def node(kind, source, target, *attributes):
        return field(1, field(1, source) + field(2, target) + field(4, kind) + b"".join(field(5, a) for a in attributes))

    def port(number, name, *sizes):
        shape = b"".join(field(1, field(2, s) if isinstance(s, str) else field(1, s)) for s in sizes)
        return field(number, field(1, name) + field(2, field(1, field(1, 1) + field(2, shape))))

    cells = [field(1, name) + field(8, 32) + field(8, 32) + field(20, 7) for name in ("kernel_shape", "strides")]
    graph = node("AveragePool", "image", "pool", *cells) + node("GlobalAveragePool", "pool", "score") + field(2, "cells")
    graph += port(11, "image", "n", 3, 224, 224) + port(12, "pool", "n", 3, 7, 7) + port(12, "score", "n", 3, 1, 1)
    return field(1, 8) + field(7, graph) + field(8, field(1, "") + field(2, 13))


def test_model_file_gives_the_same_as_the_function(spark, sf001, scratch_dir):
    pytest.importorskip("onnxruntime")
    with open(f"{scratch_dir}/cells.onnx", "wb") as f:
        f.write(pooling_model())
    network = model_file(spark, f"{scratch_dir}/cells.onnx")
    got = {r.photo_id: r for r in P.supplied_model_features_job(spark, sf001, network).collect()}
    for r in P.supplied_model_features_job(spark, sf001).collect():
        assert got[r.photo_id].shape == r.shape and np.allclose(got[r.photo_id].data, r.data, atol=1e-2)


def test_other_model_formats_have_their_own_loader(spark, sf001, scratch_dir):
    with open(f"{scratch_dir}/factor.txt", "w") as f:
        f.write("3")
    network = model_file(spark, f"{scratch_dir}/factor.txt", lambda data: LayeredNetwork({"top": lambda x: x[:, :, 0, 0] * int(data)}))
    rows = P.supplied_model_features_job(spark, sf001, network, "top").collect()
    assert rows and all(r.shape == [3] for r in rows)
