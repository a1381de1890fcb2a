"""Whitening against NumPy's full eigendecomposition."""

import numpy as np
import pytest

from orchard.llm import whitening


def whitened(spark, folder, rows):
    spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, id int, x int").write.parquet(f"{folder}/embeddings.parquet")
    return whitening.whitened_embeddings(spark, folder)


def test_chebyshev_search_equals_full_decomposition():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.normal(size=(60, 60)))[0]
    for values in (np.linspace(1, 2, 60), np.r_[np.full(52, 1.0), np.arange(8) + 1.5], np.r_[np.zeros(55), np.arange(5) + 1.0]):
        full = turn @ np.diag(values) @ turn.T
        found, vectors = whitening.strongest(lambda block: full @ block, 60, 5)
        assert np.allclose(found, np.sort(values)[::-1][:5], rtol=1e-12)
        assert np.abs(np.abs((turn[:, np.argsort(-values)[:5]] * vectors).sum(0)) - 1).max() < 1e-12


@pytest.mark.parametrize("size", [3, 40])
def test_rows_equal_numpy(spark, scratch_dir, size):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, size)) @ np.diag(np.linspace(1, 3, size)) * 0.2).astype(np.float32)
    odd = [(900, None), (901, []), (902, [float("nan")] * size), (903, [None] * size), (904, [float("inf")] * size), (905, [1.0] * (size + 1))]
    rows = [(i if i else None, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist())]
    got = whitened(spark, scratch_dir, rows + odd).toPandas()
    assert list(got.columns) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    x = np.floor(1024 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int) + 100_000
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = min(8, size)
    values, turn, total = values[::-1][:wanted], turn[:, ::-1][:, :wanted], values.sum()
    assert len(got) == 301 * wanted and (got["n"] == 301).all()
    deviation = ((301 * x - x.sum(0)) ** 2).sum(1)
    for component, part in got.groupby("component"):
        want = (x - x.mean(0)) @ turn[:, component - 1] / np.sqrt(values[component - 1])
        part = part.sort_values("vec_id", na_position="first", kind="stable")
        order = np.argsort([-1 if i is None else i for i, _ in rows], kind="stable")
        sign = np.sign(part["whitened"].to_numpy() @ want[order])
        assert np.allclose(part["whitened"], sign * want[order], atol=1e-9)
        assert (part["deviation"].to_numpy() == deviation[order]).all()
        assert np.allclose(part["explained"], values[component - 1] / total, rtol=1e-10)
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9


def test_tables_that_span_few_directions(spark, scratch_dir):
    line = whitened(spark, f"{scratch_dir}/line", [(i, [i / 4, 1.0, i / 2]) for i in range(9)]).toPandas()
    assert set(line["component"]) == {1} and abs(line["whitened"].var(ddof=0) - 1) < 1e-9
    assert whitened(spark, f"{scratch_dir}/same", [(1, [1.0, 2.0])] * 3).count() == 0
    assert whitened(spark, f"{scratch_dir}/none", []).count() == 0


def test_deviation_is_exact_or_null():
    fit = whitening.Whitening(3_000_000_000, np.array([10**14]), np.zeros((1, 0)), np.zeros(0), 1.0)
    exact = (100_000 * fit.n - 10**14) ** 2
    assert exact > 2**63 and whitening.deviations(np.array([[100_000]]), fit) == [None]
    assert whitening.deviations(np.array([[33_333]]), fit) == [(33_333 * fit.n - 10**14) ** 2]
