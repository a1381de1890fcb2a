"""Embedding whitening: the strongest directions of a table of vectors, each scaled to unit variance.

The directions are eigenvectors of the covariance matrix, found by Chebyshev-filtered subspace
iteration (Zhou et al., 2006). The matrix is never built. All that touches the vectors is a pass that
multiplies it with a narrow block: each task adds up its own rows, and a few sums reach the driver, as
large as the block, whatever the number of rows. A filter is a polynomial of the matrix, applied by a
three-term recurrence of passes, that damps the directions that are not wanted. Then the block is made
orthogonal, and a small eigenproblem (Rayleigh-Ritz) gives the best directions within it. The search
ends when each wanted direction is certified: what the matrix adds to it sideways is below ``TOLERANCE``.

Entries are rounded down to whole numbers (``SCALE`` steps to 1, plus ``SHIFT``), so that sums over all
rows are exact. Vectors that are null or empty or hold null or non-finite entries are left out, and so
are those that differ in length from most others (the shorter on a tie). Repeated rows count as often as
they occur. There are no more directions than the vectors span, and none if all are equal: then, and for
an empty table, no rows come back. Only the two named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.session import fresh_path

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
#: Columns of the searched block for each wanted direction, and passes of one filter.
SPARE, DEGREE = 4, 12
TOLERANCE = 1e-13
#: Filters after which a search counts as failed.
MOST_FILTERS = 60
#: Tasks that add up the sums of all others.
ADDING_TASKS = 8


@dataclass
class Whitening:
    """``directions`` are the columns of a matrix; ``variances`` fall; ``total`` is the sum of all variances."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = float("nan")

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.sums / self.n


def whole_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and the whole numbers ``x`` of every usable vector, stored."""
    entry = F.col(vector).cast("array<double>")
    finite = ~F.exists(entry, lambda c: F.isnan(c) | (F.abs(c) == float("inf")) | c.isNull())
    x = F.transform(entry, lambda c: F.floor(c * SCALE) + SHIFT)
    path = fresh_path(df.sparkSession, "vectors")
    df.where(finite & (F.size(entry) > 0)).select(F.col(key).alias("id"), x.alias("x")).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("x") == (sizes["size"] if sizes else 0))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def add_up(rows: DataFrame, measure, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``measure(x)`` over all batches ``x`` of vectors, an array of ``shape``."""

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(matrix(batch.column(0))).ravel() for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    def of_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(sums.as_py(), dtype) for batch in batches for sums in batch.column(0))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    dtype = measure(np.zeros((1, shape[0]), np.int64)).dtype
    partial = rows.select("x").mapInArrow(of_rows, "sums binary").repartition(ADDING_TASKS).mapInArrow(of_sums, "sums binary")
    return sum((np.frombuffer(r["sums"], dtype) for r in partial.collect()), np.zeros(1, dtype)).reshape(shape)


def orthogonal(block: np.ndarray) -> np.ndarray:
    return np.linalg.qr(block)[0]


def lower_edge(multiply, size: int, steps: int = 8) -> float:
    """A bound that hardly any variance lies below, from a few Lanczos steps (Zhou and Li, 2011)."""
    steps = min(steps, size)
    q, before, beta = np.random.default_rng(2).normal(size=size), np.zeros(size), 0.0
    q /= np.linalg.norm(q)
    small = np.zeros((steps, steps))
    for i in range(steps):
        rest = multiply(q[:, None])[:, 0] - beta * before
        small[i, i] = q @ rest
        rest -= small[i, i] * q
        beta = np.linalg.norm(rest)
        if i + 1 == steps or beta < 1e-12 * abs(small[0, 0]):
            return max(0.0, np.linalg.eigvalsh(small[: i + 1, : i + 1])[0] - beta)
        small[i, i + 1] = small[i + 1, i] = beta
        before, q = q, rest / beta
    return 0.0


def strongest(multiply, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their vectors, of the matrix behind ``multiply``."""
    width = min(size, SPARE * wanted)
    block, low = orthogonal(np.random.default_rng(1).normal(size=(size, width))), None
    for _ in range(MOST_FILTERS):
        image = multiply(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        sideways = np.linalg.norm(image - block * values, axis=0)[:wanted]
        if (sideways <= TOLERANCE * values[0] * np.sqrt(size)).all():
            return values[:wanted], block[:, :wanted]
        low = lower_edge(multiply, size) if low is None else low
        # Values between low and high shrink to at most 1; those above grow with each term.
        high = max(values[-1], low + 1e-9 * values[0])
        centre, half = (high + low) / 2, (high - low) / 2
        growth = sigma = half / (values[0] - centre)
        older, block = block, (image - centre * block) * (growth / half)
        for _ in range(DEGREE - 1):
            new_growth = 1 / (2 / sigma - growth)
            older, block = block, (multiply(block) - centre * block) * (2 * new_growth / half) - growth * new_growth * older
            growth = new_growth
        block = orthogonal(block)
    raise RuntimeError(f"directions not certified after {MOST_FILTERS} filters; are two variances all but equal?")


def fit_whitening(rows: DataFrame, wanted: int = COMPONENTS) -> Whitening | None:
    """Fit on all ``rows`` (see ``whole_vectors``); None if there are none."""
    first = rows.select(F.size("x").alias("size")).first()
    if first is None:
        return None
    size = first["size"]
    sums = add_up(rows, lambda x: np.vstack([x.sum(0), np.full(x.shape[1], len(x))]).T, (size, 2))
    n, sums = int(sums[0, 1]), sums[:, 0]
    mean = sums / n

    def multiply(block: np.ndarray) -> np.ndarray:
        return add_up(rows, lambda x: (x - mean).T @ ((x - mean) @ block), (size, block.shape[1])) / n

    total = float(add_up(rows, lambda x: ((x - mean) ** 2).sum(0), (size,)).sum()) / n
    if total == 0:
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), total)
    values, directions = strongest(multiply, size, min(wanted, size))
    spanned = values > 1e-12 * values[0]
    values, directions = values[spanned], directions[:, spanned]
    directions = directions * np.sign(directions[np.abs(directions).argmax(0), np.arange(len(values))])
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max())
    return Whitening(n, sums, directions, values, total, error)


def deviations(x: np.ndarray, fit: Whitening) -> list[int | None]:
    """For each row, the sum of (n x - sum)² over its entries, exact; null if it is beyond 64 bits."""
    furthest = max(int(np.abs(x).max(initial=0)) * fit.n, int(np.abs(fit.sums).max())) * 2
    if furthest < 2**62:
        off = x * fit.n - fit.sums
        if int(np.abs(off).max(initial=0)) ** 2 * x.shape[1] < 2**63:
            return (off**2).sum(1).tolist()
    off = x.astype(object) * fit.n - fit.sums.astype(object)
    return [v if v < 2**63 else None for v in (off**2).sum(1)]


def whiten(rows: DataFrame, fit: Whitening) -> DataFrame:
    """A row for each vector and direction: ``id, component, n, deviation, whitened, explained``."""
    id_type = rows.schema["id"].dataType.simpleString()
    width, scaled = len(fit.variances), fit.directions / np.sqrt(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(1))
            each = np.repeat(np.arange(len(x)), width)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), fit.n)),
                pa.array(deviations(x, fit), pa.int64()).take(pa.array(each)),
                pa.array((fit.centred(x) @ scaled).ravel()),
                pa.array(np.tile(fit.variances / fit.total, len(x))),
            ], ["id", "component", "n", "deviation", "whitened", "explained"])

    schema = f"id {id_type}, component int, n long, deviation long, whitened double, explained double"
    return rows.select("id", "x").mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the eight strongest directions of all of them."""
    rows = whole_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"), "vec_id", "embedding")
    fit = fit_whitening(rows)
    if fit is None or not len(fit.variances):
        return whiten(rows.limit(0), Whitening(1, np.zeros(1), np.zeros((1, 0)), np.zeros(0), 1.0)).withColumnRenamed("id", "vec_id").withColumn("identity_error", F.lit(None).cast("double"))
    return whiten(rows, fit).withColumnRenamed("id", "vec_id").withColumn("identity_error", F.lit(fit.identity_error))
