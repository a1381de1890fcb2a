"""Quality classifier: a convolutional network over the bytes of whole texts, in NumPy.

A text is cut into overlapping chunks that cover all of it. Learned filters slide over every
chunk; each filter's largest response in a chunk counts. The largest and the mean of these over
all chunks give one probability. Only the bytes of the text are inputs.

The network is fitted on a sample of at most ``SAMPLE`` labelled texts of each class. Null and
empty texts get the score of a text of zero bytes. Without labelled rows of both classes, every
score is the share of good rows (0.5 without any). Of rows that repeat an id, one is learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.llm.words import text_bytes, text_slices

#: Largest number of texts of each class to learn from.
SAMPLE = 1200
#: The sample is drawn from so many parts of each class, each in a task of its own.
PARTS = 4
THRESHOLD = 0.7
WIDTH, FILTERS, CHUNK = 8, 16, 256
EPOCHS, BATCH, RATE, DECAY = 8, 32, 0.01, 1e-4


def chunk_matrix(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks as rows of CHUNK + WIDTH - 1 bytes, and the first row of each text."""
    sizes = np.diff(offsets)
    rows = np.concatenate(([0], np.cumsum((sizes + WIDTH) // CHUNK + 1)))
    padded = np.zeros((rows[-1] + 1) * CHUNK, np.uint8)
    padded[np.arange(len(data)) + np.repeat(rows[:-1] * CHUNK - offsets[:-1], sizes)] = data
    chunks = np.lib.stride_tricks.as_strided(padded, (rows[-1], CHUNK + WIDTH - 1), (CHUNK, 1)).copy()
    chunks[rows[1:] - 1, CHUNK:] = 0  # a text's last chunk does not reach into the next text
    return chunks, rows[:-1]


class ByteNetwork:
    """Byte embeddings, filters of WIDTH bytes and a logistic layer over the pooled responses."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        kinds = np.zeros((256, 8), np.float32)
        for kind, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \n\t\r", b".,;:?'\"-()", range(128, 256))):
            kinds[list(members), kind] = 1
        kinds[33:127, 6] = kinds[33:127, :6].sum(1) == 0
        self.parts = {
            "embedding": kinds + random.normal(0, 0.05, kinds.shape).astype(np.float32),
            "filters": random.normal(0, 0.3, (WIDTH, 8, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "weights": random.normal(0, 0.1, 2 * FILTERS).astype(np.float32),
            "shift": np.zeros(1, np.float32),
        }
        self.parts["embedding"][0] = 0

    def pair_tables(self) -> list[np.ndarray]:
        """What each pair of neighbouring bytes adds to the responses, for every second place."""
        single = self.parts["embedding"] @ self.parts["filters"]
        return [(single[j][:, None] + single[j + 1][None]).reshape(65536, FILTERS) for j in range(0, WIDTH, 2)]

    def responses(self, chunks: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        pairs = chunks[:, :-1].astype(np.int32) * 256 + chunks[:, 1:]
        total = tables[0][pairs[:, :CHUNK]]
        for j, table in enumerate(tables[1:], 1):
            total += table[pairs[:, 2 * j : 2 * j + CHUNK]]
        return total

    def pool(self, largest: np.ndarray, first: np.ndarray) -> np.ndarray:
        """From each chunk's largest responses to the two features per filter of each text."""
        seen = np.maximum(largest + self.parts["bias"], 0)
        counts = np.diff(np.append(first, len(seen)))[:, None]
        return np.hstack([np.maximum.reduceat(seen, first), np.add.reduceat(seen, first) / counts])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text."""
        tables, out = self.pair_tables(), [np.zeros(0)]
        for low, high in text_slices(texts, 1 << 17):
            chunks, first = chunk_matrix(*text_bytes(texts.slice(low, high - low)))
            largest = np.vstack([self.responses(chunks[i : i + 64], tables).max(1) for i in range(0, len(chunks), 64)])
            out.append(self.probability(self.pool(largest, first)))
        return np.concatenate(out)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features.astype(float) @ self.parts["weights"] + self.parts["shift"][0], -30, 30)))

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the log loss; it flows only through the place of each largest response."""
        p = self.parts
        chunks, first = chunk_matrix(*text_bytes(texts))
        tables, best = self.pair_tables(), np.zeros((len(chunks), FILTERS), np.int64)
        largest = np.zeros((len(chunks), FILTERS), np.float32)
        for i in range(0, len(chunks), 64):
            found = self.responses(chunks[i : i + 64], tables)
            best[i : i + 64], largest[i : i + 64] = found.argmax(1), found.max(1)
        features = self.pool(largest, first)
        error = ((self.probability(features) - labels) / len(labels)).astype(np.float32)
        counts = np.diff(np.append(first, len(chunks)))
        seen = np.maximum(largest + p["bias"], 0)
        owner = np.repeat(np.arange(len(first)), counts)
        top = seen == features[owner, :FILTERS]
        back = error[owner, None] * (p["weights"][:FILTERS] * top / np.maximum(np.add.reduceat(top, first, dtype=np.float32), 1)[owner] + p["weights"][FILTERS:] / counts[owner, None])
        back *= seen > 0
        single = np.zeros((WIDTH, 256, FILTERS), np.float32)
        lane = np.arange(FILTERS)
        for j in range(WIDTH):
            byte = np.take_along_axis(chunks, best + j, 1).astype(np.int64)
            single[j] = np.bincount((byte * FILTERS + lane).ravel(), back.ravel(), 256 * FILTERS).reshape(256, FILTERS)
        embedding = np.einsum("jbf,jdf->bd", single, p["filters"])
        embedding[0] = 0
        return {"embedding": embedding, "filters": np.einsum("bd,jbf->jdf", p["embedding"], single), "bias": back.sum(0), "weights": features.T @ error, "shift": error.sum(keepdims=True)}

    def fit(self, texts: pa.Array, labels: np.ndarray, good_share: float, seed: int = 7) -> ByteNetwork:
        """Adam over batches drawn evenly from both classes, then a shift to the real ``good_share``."""
        good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
        if not len(good) or not len(bad):
            self.parts["weights"][:] = 0
            self.parts["shift"][0] = np.log((good_share + 1e-3) / (1 - good_share + 1e-3))
            return self
        random, step = np.random.default_rng(seed), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.parts.items()} for _ in range(2))
        steps = EPOCHS * max(30, (len(labels) + BATCH - 1) // BATCH)
        for step in range(1, steps + 1):
            rows = np.concatenate([random.choice(good, BATCH // 2), random.choice(bad, BATCH // 2)])
            rate = RATE * (1 - (step - 1) / steps)
            for k, g in self.gradients(texts.take(pa.array(rows)), labels[rows]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.parts[k] -= (rate * (mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8) + DECAY * self.parts[k])).astype(np.float32)
        self.parts["shift"][0] += np.log(good_share / (1 - good_share))
        return self


def held_out(key: str = "doc_id") -> Column:
    """A quarter of the rows, by their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> ByteNetwork:
    """A network fitted on the labelled rows that are not held out; class 1 is good."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & ~held_out(key)).groupBy(key).agg(F.max(label).cast("int").alias("_label"))
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    share = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    order = Window.partitionBy("_label", F.pmod(F.xxhash64(key), F.lit(PARTS))).orderBy(F.xxhash64(key), key)
    sample = known.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= SAMPLE // PARTS).select(key, "_label")
    texts_of = documents.select(key, text).join(F.broadcast(sample), key).groupBy(key, "_label").agg(F.min(text).alias(text))
    rows = texts_of.toArrow().sort_by(key).combine_chunks()
    texts = rows[text].combine_chunks() if len(rows) else pa.array([], pa.string())
    return ByteNetwork().fit(texts, rows["_label"].to_numpy().astype(np.float32), share)


def score_quality(df: DataFrame, network: ByteNetwork, text: str = "text", name: str = "score") -> DataFrame:
    """``df`` with the probability that each text is good."""
    shared = df.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return df.withColumn(name, score(text))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    network = fit_quality(documents, spark.read.parquet(f"{base_dir}/labels.parquet"))
    scored = score_quality(documents, network)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
