"""Toxicity by a classifier chain of linear models over the words of whole texts.

Categories are predicted one after the other. Each model sees which words a text has and the
probabilities of all earlier categories. For training, those probabilities come from models that
did not see the text (out-of-fold predictions), so that later models learn how far to trust
them. An L1 penalty leaves weights only on words that tell, so long clean texts stay clean.

The chain is fitted on at most ``SAMPLE`` labelled texts with and as many without the last
category. Null and empty texts have no words. Without labelled rows all scores are 0.5.
Of rows that repeat an id, one is learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.words import split_words, text_slices

SAMPLE = 2000
#: The sample is drawn from so many parts of each class, each in a task of its own.
PARTS = 4
WORD_BITS = 20
FOLDS, STEPS = 4, 150
PENALTY = 3e-4
#: A word counts if so many texts of the sample have it.
LEAST_TEXTS = 3
THRESHOLD = 0.5


class Model(NamedTuple):
    """Weights of hashed words (zero for most), of earlier categories, and the intercept."""

    words: np.ndarray
    earlier: np.ndarray
    intercept: float


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashed words of the texts, without repeats."""
    words = split_words(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    both = np.unique(row << WORD_BITS | (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    return both >> WORD_BITS, both & ((1 << WORD_BITS) - 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_model(row: np.ndarray, word: np.ndarray, earlier: np.ndarray, labels: np.ndarray) -> Model:
    """Logistic regression with an L1 penalty on words, by accelerated proximal gradient steps."""
    n, size = len(labels), 1 << WORD_BITS
    share = min(max(labels.mean(), 1 / (n + 2)), 1 - 1 / (n + 2))
    if not 0 < labels.sum() < n:
        return Model(np.zeros(size, np.float32), np.zeros(earlier.shape[1]), float(np.log(share / (1 - share))))
    seen, place = np.unique(word, return_inverse=True)
    w, v = np.zeros(len(seen)), np.zeros(earlier.shape[1] + 1)
    dense = np.hstack([earlier, np.ones((n, 1))])
    texts_of = np.bincount(place, minlength=len(seen))
    pace = 4 * n / np.maximum(texts_of, 1) / 8  # a step of its own for each word, as some are rare
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / n  # both classes weigh the same
    ahead_w, ahead_v, t = w, v, 1.0
    for _ in range(STEPS):
        error = (sigmoid(np.bincount(row, ahead_w[place], n) + dense @ ahead_v) - labels) * weight
        step = ahead_w - pace * np.bincount(place, error[row], len(seen))
        new_w = np.sign(step) * np.maximum(np.abs(step) - pace * PENALTY, 0)
        new_v = ahead_v - dense.T @ error
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        if error @ (np.bincount(row, (new_w - w)[place], n) + dense @ (new_v - v)) > 0:
            t = before = 1.0  # the last move went uphill: start the momentum anew
        ahead_w, ahead_v = new_w + (before - 1) / t * (new_w - w), new_v + (before - 1) / t * (new_v - v)
        w, v = new_w, new_v
    words = np.zeros(size, np.float32)
    words[seen] = w
    return Model(words, v[:-1], float(v[-1]))


def predict(model: Model, row: np.ndarray, word: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    weight = model.words[word]
    told = np.flatnonzero(weight)
    return sigmoid(np.bincount(row[told], weight[told], len(earlier)) + earlier @ model.earlier + model.intercept)


def fit_chain(row: np.ndarray, word: np.ndarray, labels: np.ndarray) -> list[Model]:
    """A model per column of ``labels``, in order."""
    n, counts = len(labels), np.bincount(word, minlength=1 << WORD_BITS)
    common = counts[word] >= LEAST_TEXTS
    row, word = row[common], word[common]
    fold, earlier, chain = np.arange(n) % FOLDS, np.zeros((n, 0)), []
    for label in labels.T.astype(float):
        chain.append(fit_model(row, word, earlier, label))
        unseen = np.zeros(n)
        for k in range(FOLDS if labels.shape[1] > len(chain) else 0):
            learn = np.flatnonzero(fold != k)
            place = np.cumsum(fold != k) - 1
            used = fold[row] != k
            part = fit_model(place[row[used]], word[used], earlier[learn], label[learn])
            unseen[fold == k] = predict(part, row, word, earlier)[fold == k]
        earlier = np.hstack([earlier, unseen[:, None]])
    return chain


def fit_toxicity(documents: DataFrame, labels: DataFrame, categories: list[str], key: str = "doc_id", text: str = "text") -> list[Model]:
    """A chain over the 0/1 columns ``categories`` of ``labels``; rows with a null label are left out."""
    known = labels.select(key, *categories).dropna().dropDuplicates([key])
    order = Window.partitionBy(categories[-1], F.pmod(F.xxhash64(key), F.lit(PARTS))).orderBy(F.xxhash64(key), key)
    sample = known.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= SAMPLE // PARTS).drop("_n")
    targets = [F.col(c).cast("double").alias(f"_label{i}") for i, c in enumerate(categories)]
    joined = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(sample.select(F.col(key).alias("_key"), *targets)), "_key")
    joined = joined.groupBy("_key", *(f"_label{i}" for i in range(len(categories)))).agg(F.min("_text").alias("_text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column("_text")):
                part = batch.slice(low, high - low)
                row, word = text_words(part.column("_text"))
                cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
                words = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(word, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("_key"), words, *(part.column(f"_label{i}") for i in range(len(categories)))], ["key", "words", *(f"l{i}" for i in range(len(categories)))])

    schema = f"key {documents.schema[key].dataType.simpleString()}, words array<int>, " + ", ".join(f"l{i} double" for i in range(len(categories)))
    rows = joined.mapInArrow(hashed, schema).toArrow().sort_by("key").combine_chunks()
    if not len(rows):
        return [Model(np.zeros(1 << WORD_BITS, np.float32), np.zeros(i), 0.0) for i in range(len(categories))]
    lists = rows["words"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return fit_chain(np.repeat(np.arange(len(rows)), sizes), lists.flatten().to_numpy().astype(np.int64), np.column_stack([rows[f"l{i}"].to_numpy() for i in range(len(categories))]))


def score_toxicity(df: DataFrame, chain: list[Model], categories: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: its key and the probability of each category."""
    sparse = [(np.flatnonzero(m.words), m.words[m.words != 0], m.earlier, m.intercept) for m in chain]
    shared = df.sparkSession.sparkContext.broadcast(sparse)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = []
        for places, weights, earlier, intercept in shared.value:
            words = np.zeros(1 << WORD_BITS, np.float32)
            words[places] = weights
            models.append(Model(words, earlier, intercept))
        telling = np.any([m.words != 0 for m in models], axis=0)
        for batch in batches:
            for low, high in text_slices(batch.column(1)):
                part = batch.slice(low, high - low)
                words = split_words(part.column(1))
                hashed = (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
                kept = np.flatnonzero(telling[hashed])
                row = np.searchsorted(words.offsets, kept, "right") - 1
                both = np.unique(row << WORD_BITS | hashed[kept])
                row, word = both >> WORD_BITS, both & ((1 << WORD_BITS) - 1)
                found = np.zeros((part.num_rows, 0))
                for model in models:
                    found = np.hstack([found, predict(model, row, word, found)[:, None]])
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found.T.copy())], [key, *categories])

    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, " + ", ".join(f"`{c}` double" for c in categories)
    return df.select(key, text).mapInArrow(score, schema)
