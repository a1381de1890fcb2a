"""N-gram Jaccard join: all texts whose word shingles overlap by ``THRESHOLD`` or more.

Texts with equal sets of shingles are one text with copies. Texts that agree in a band of
MinHash values become candidates; at the threshold, all bands miss a pair with a chance under
one in ten million. Groups of candidates are compared pair by pair inside a task: MinHash values
are counted a few at a time, and a pair is dropped as soon as the posterior probability that its
similarity reaches the threshold falls below ``TOLERANCE``. All other pairs are compared exactly
by their shingles.

A large group is cut into blocks, and each pair of blocks is a task of its own, so no task holds
more than two blocks and no pair of texts becomes a row. Texts without words (null, empty) are
copies of one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.components import connected_components, star_edges
from orchard.llm.words import mix, shingles, split_words, text_slices
from orchard.session import fresh_path

THRESHOLD = 0.8
TOLERANCE = 1e-6
BANDS, BAND_HASHES = 32, 4
HASHES = BANDS * BAND_HASHES
#: MinHash values compared before the next decision.
STEP = 16
BLOCK = 512

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """HASHES MinHash values for each text; those of a text without shingles are the largest value."""
    out = np.full((HASHES, len(offsets) - 1), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        for row, factor in zip(out, _FACTORS, strict=True):
            row[full] = np.minimum.reduceat(hashes * factor, offsets[:-1][full]) >> np.uint64(32)
    return out.T


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """For each number of steps, how many equal MinHash values a pair needs to stay.

    With a uniform prior, the similarity after m of n equal values exceeds t with the
    probability that a binomial variable of n + 1 draws with chance t is at most m.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def link_block(texts: pa.Array, side: np.ndarray | None = None, threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """Links of each text within the block, and the first text that each is connected with.

    With ``side`` (0 or 1 per text), only texts of different sides are compared.
    """
    n = len(texts)
    sets, values = [], []
    for low, high in text_slices(texts):
        hashes, offsets = shingles(split_words(texts.slice(low, high - low)))
        values.append(signatures(hashes, offsets))
        sets += [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    values = np.vstack(values)
    sizes = np.array([len(s) for s in sets])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(numbers, np.cumsum(sizes)[:-1])
    needed = least_matches(threshold)
    links, root, marked = np.zeros(n, np.int64), np.arange(n), np.zeros(len(numbers) + 1, bool)
    for i in range(n - 1):
        others = np.arange(i + 1, n) if side is None else i + 1 + np.flatnonzero(side[i + 1 :] != side[i])
        others = others[np.minimum(sizes[others], sizes[i]) >= threshold * np.maximum(sizes[others], sizes[i]) - 1e-9]
        matches = np.zeros(len(others), np.int64)
        for step, least in enumerate(needed):
            part = slice(step * STEP, (step + 1) * STEP)
            matches += (values[others, part] == values[i, part]).sum(1)
            stay = matches >= least
            others, matches = others[stay], matches[stay]
        if not len(others):
            continue
        marked[sets[i]] = True
        common = np.add.reduceat(marked[np.concatenate([sets[j] for j in others])], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        marked[sets[i]] = False
        linked = others[common >= threshold * (sizes[i] + sizes[others] - common) - 1e-9]
        links[i] += len(linked)
        links[linked] += 1
        joined = np.unique(root[np.append(linked, i)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return links, root


def _band_rows(df: DataFrame, key: str, text: str) -> DataFrame:
    """Each row's ``mark``, the hash of its text's set of shingles (``node``) and its ``bands``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column(1)):
                hashes, offsets = shingles(split_words(batch.column(1).slice(low, high - low)))
                node = [int(np.unique(hashes[a:b]).sum(dtype=np.uint64)) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                values, keys = signatures(hashes, offsets).astype(np.uint64), np.zeros((high - low, BANDS), np.uint64)
                for i in range(BAND_HASHES):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, i * BANDS : (i + 1) * BANDS] + np.arange(BANDS, dtype=np.uint64))
                bands = pa.ListArray.from_arrays(pa.array(np.arange(high - low + 1) * BANDS, pa.int32()), pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), batch.column(2).slice(low, high - low), pa.array(np.array(node, np.uint64).view(np.int64)), bands], ["id", "mark", "node", "bands"])

    return df.select(key, text, F.xxhash64(key, text)).mapInArrow(rows, f"id {df.schema[key].dataType.simpleString()}, mark long, node long, bands array<long>")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by group; each group is compared once all its rows are there."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        nodes = rows["node"].to_numpy()
        rows = rows.take(np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))).combine_chunks()  # repeated rows count once
        nodes, side = rows["node"].to_numpy(), rows["side"].to_numpy()
        count, root = link_block(rows["text"].combine_chunks(), side if rows["left"][0] != rows["right"][0] else None)
        linked = np.flatnonzero(count)
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]]), pa.array(count[linked])], ["a", "b", "links"])

    names = ["component", "left", "right"]
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.column_stack([batch.column(c).to_numpy() for c in names])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if waiting and tuple(waiting[-1].column(c)[0].as_py() for c in names) != tuple(keys[low].tolist()):
                yield links(pa.Table.from_batches(waiting))
                waiting = []
            waiting.append(batch.slice(low, high - low))
    if waiting:
        yield links(pa.Table.from_batches(waiting))


def join_similar(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: ``key``, ``class_id``, ``n_links`` and ``n_copies``.

    Rows that are linked, directly or through others, share a ``class_id``: the smallest id
    among them. ``n_links`` counts the different texts that a text is similar to, ``n_copies``
    the rows with the same shingles.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "bands")
    _band_rows(df, key, text).write.parquet(path)
    rows = spark.read.parquet(path)

    bands = rows.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    candidates = connected_components(star_edges(bands.join(shared, "band").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()))

    blocks = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    one = rows.groupBy("node").agg(F.min("mark").alias("mark"))
    block = candidates.join(blocks, "component").join(one, "node").withColumn("block", F.expr("cast(pmod(xxhash64(node, 1), n) as int)"))
    texts = df.select(F.xxhash64(key, text).alias("mark"), F.col(text).alias("text")).join(block, "mark")
    paired = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1))).select(
        "component", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), (F.col("block") > F.col("other")).cast("int").alias("side"), "node", "text"
    )
    groups = ["component", "left", "right"]
    path = fresh_path(spark, "links")
    paired.repartition(*groups).sortWithinPartitions(*groups, "node").mapInArrow(_compare, "a long, b long, links long").write.parquet(path)
    links = spark.read.parquet(path)

    classes = connected_components(star_edges(links))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    copies = rows.groupBy("node").agg(F.count("*").alias("n_copies"), F.min("id").alias("least"))
    nodes = copies.join(classes, "node", "left").join(counts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = nodes.groupBy("component").agg(F.min("least").alias("class_id"))
    known = nodes.join(ids, "component").select("node", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    return rows.select(F.col("id").alias(key), "node").join(known, "node").drop("node")


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of similar documents that each document belongs to."""
    return join_similar(spark.read.parquet(f"{base_dir}/documents.parquet"))
