"""Near copies by MinHash: groups of texts that are linked by a shingle similarity of ``LEAST_PERCENT``.

A word is whatever stands between white space; A-Z count as a-z. A text stands for its set of runs of
``SHINGLE`` words. Its signature comes from one hash of each run (one-permutation hashing, Li et al.,
2012): the hash names a bin, and each bin keeps its least value. An empty bin takes the value of another,
found by a random walk that is the same for all texts (optimal densification, Shrivastava, 2017). Texts
that agree in a whole band of bins share a bucket. Two texts at the threshold share none of the
``BANDS`` buckets with a chance of eight in a million.

Not all pairs in a bucket are compared. One text is the centre of a star, and the others are compared
with it on their full sets. A bucket that still holds texts of different groups gets another centre,
which differs from bucket to bucket, until a whole round of stars finds no new link. So the number of
comparisons grows with the number of texts, even if thousands share a template but are not similar.

Equal texts and texts with equal sets are one text with copies. Null texts and texts without words have
an empty set and are linked with nothing. A row without an id belongs to its group but is never kept;
rows that repeat the smallest id of a group are all kept. An empty table gives no rows. Only the two
named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.bit_filter import build_filter, may_hold
from orchard.llm.components import connected_components
from orchard.llm.words import mix, shingles, split_words, text_slices
from orchard.session import fresh_path

SHINGLE = 4
LEAST_PERCENT = 80
BANDS, BAND_BINS = 64, 8
BINS = BANDS * BAND_BINS
#: Texts that one task compares with a centre before another task takes over.
SHARE = 2048

#: Bytes of words, with A-Z as a-z. 255 is no byte of UTF-8 and stands for the byte 0, which is part of words.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[0] = 255
FOLD[ord("A") : ord("Z") + 1] += 32
FOLD[[9, 10, 11, 12, 13, 32]] = 0

#: Where an empty bin looks for a value: at random bins first, then at one after the other.
_bins = np.arange(BINS)
WALK = np.vstack([
    (mix(np.arange(BINS * BINS, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64).reshape(BINS, BINS),
    (_bins[:, None] + _bins) % BINS,
])


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``BINS`` values for each text that has shingles; the others have the largest value in all bins."""
    empty = np.uint64(1 << 32)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    out = np.full((len(offsets) - 1) * BINS, empty)
    np.minimum.at(out, text * BINS + bins.astype(np.int64), hashes & np.uint64(0xFFFFFFFF))
    out = out.reshape(-1, BINS)
    filled = out.copy()
    rows, places = np.nonzero((out == empty) & (np.diff(offsets) > 0)[:, None])
    for step in WALK:
        if not len(rows):
            break
        found = out[rows, step[places]]
        filled[rows, places] = found
        still = found == empty
        rows, places = rows[still], places[still]
    return filled


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of ``texts`` with the shingles of their texts, each once and in order, and the offsets."""
    for low, high in text_slices(texts):
        hashes, offsets = shingles(split_words(texts.slice(low, high - low), FOLD), SHINGLE)
        text = np.repeat(np.arange(high - low), np.diff(offsets))
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        first = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)]
        yield low, high, hashes[first], np.searchsorted(text[first], np.arange(high - low + 1))


def _signed_rows(df: DataFrame, key: str, text: str) -> DataFrame:
    """Each row's ``id``, its ``mark`` (of id and text), ``size`` and ``node`` of its set, and ``bands``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, hashes, offsets in shingle_sets(batch.column(1)):
                values, keys = signatures(hashes, offsets), np.zeros((high - low, BANDS), np.uint64)
                for i in range(BAND_BINS):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, i * BANDS : (i + 1) * BANDS] + np.arange(BANDS, dtype=np.uint64))
                bands = pa.ListArray.from_arrays(pa.array(np.arange(high - low + 1) * BANDS, pa.int32()), pa.array(keys.ravel().view(np.int64)))
                columns = [batch.column(0).slice(low, high - low), batch.column(2).slice(low, high - low), pa.array(np.diff(offsets)), pa.array(_node(hashes, offsets)), bands]
                yield pa.RecordBatch.from_arrays(columns, ["id", "mark", "size", "node", "bands"])

    schema = f"id {df.schema[key].dataType.simpleString()}, mark long, size long, node long, bands array<long>"
    return df.select(key, text, F.xxhash64(key, text)).mapInArrow(rows, schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _may_hold(wanted: DataFrame, column: str):
    """A function that drops values that are not in ``wanted`` from arrays, before they are shuffled."""
    bits = wanted.sparkSession.sparkContext.broadcast(build_filter(wanted, column))

    @F.arrow_udf("array<long>")
    def held(lists: pa.Array) -> pa.Array:
        values = lists.flatten().to_numpy()
        kept = may_hold(bits.value, values.view(np.uint64))
        ends = np.concatenate(([0], np.cumsum(kept)))[np.cumsum(np.concatenate(([0], lists.value_lengths().to_numpy())))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[kept]))

    return held


def _node(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A number for each set that follows from its members."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)))
    return (sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)


def _sets_of(df: DataFrame, key: str, text: str, marks: DataFrame) -> DataFrame:
    """``node`` and ``set`` (sorted hashes, as bytes) for the rows whose ``mark`` is in ``marks``.

    Rows that are repeated, and hardly any others, can give a set more than once; that changes no result.
    """
    bits = df.sparkSession.sparkContext.broadcast(build_filter(marks, "mark"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = batch.column(0).to_numpy()
            wanted = np.flatnonzero(may_hold(bits.value, found.view(np.uint64)))
            new = [i for i in wanted if found[i] not in seen and not seen.add(found[i])]
            texts = batch.column(1).take(pa.array(new, pa.int64()))
            for low, high, hashes, offsets in shingle_sets(texts):
                data = pa.Array.from_buffers(pa.large_binary(), high - low, [None, pa.py_buffer(offsets * 8), pa.py_buffer(hashes)])
                yield pa.RecordBatch.from_arrays([pa.array(_node(hashes, offsets)), data.cast(pa.binary())], ["node", "set"])

    return df.select(F.xxhash64(key, text).alias("mark"), text).mapInArrow(rows, "node long, set binary")


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by ``centre, share``, a centre's own set first; gives those similar to it."""
    now, own = None, np.zeros(0, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        centre, share, node, sets = (batch.column(i) for i in range(4))
        centre, share, node = centre.to_numpy(), share.to_numpy(), node.to_numpy()
        cuts = np.flatnonzero(np.append(True, (centre[1:] != centre[:-1]) | (share[1:] != share[:-1])))
        linked = np.zeros(len(node), bool)
        for low, high in zip(cuts, np.append(cuts[1:], len(node)), strict=True):
            if now != (centre[low], share[low]):
                now, own = (centre[low], share[low]), np.frombuffer(sets[int(low)].as_buffer(), np.uint64)
            for i in range(low, high):
                other = np.frombuffer(sets[i].as_buffer(), np.uint64)
                both = np.count_nonzero(own[np.minimum(own.searchsorted(other), len(own) - 1)] == other)
                linked[i] = 100 * both >= LEAST_PERCENT * (len(own) + len(other) - both)
        linked &= node != centre
        yield pa.RecordBatch.from_arrays([pa.array(centre[linked]), pa.array(node[linked])], ["a", "b"])


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``centre, node``) that are similar enough, as ``a, b``."""
    shares = pairs.groupBy("centre").agg(F.ceil(F.count("*") / SHARE).alias("shares"))
    own = shares.select("centre", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("centre").alias("node"))
    others = pairs.join(shares, "centre").select("centre", F.expr("pmod(xxhash64(node), shares)").alias("share"), "node")
    wanted = stored(own.unionByName(others), "compared")
    sets = sets.where(F.size(_may_hold(wanted, "node")(F.array("node"))) > 0)
    rows = wanted.join(sets, "node").select("centre", "share", "node", "set", (F.col("node") != F.col("centre")).alias("other"))
    return rows.repartition("centre", "share").sortWithinPartitions("centre", "share", "other").mapInArrow(_similar, "a long, b long")


def _linked_groups(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, component`` of all nodes that are linked, from ``buckets`` (``band, node, size``)."""
    groups = links = compared = None
    for star in count():
        if groups is None:
            grouped, order = buckets.withColumn("component", F.col("node")), F.col("node")
        else:
            grouped = buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
            order = F.xxhash64("node", "band", F.lit(star))
        text = F.struct(order.alias("order"), F.col("node").alias("centre"), F.col("size").alias("own"), F.col("component").alias("group"))
        ends = grouped.groupBy("band").agg(F.min(text).alias("middle"), F.min("component").alias("low"), F.max("component").alias("high"))
        # A bucket whose texts are all in one group has nothing left to compare.
        mixed = ends.where("low < high").select("band", "middle.centre", "middle.own", "middle.group")
        buckets = stored(grouped.join(mixed, "band"), "buckets")
        near = F.expr(f"100 * least(size, own) >= {LEAST_PERCENT} * greatest(size, own)")
        pairs = buckets.where((F.col("group") != F.col("component")) & near).select("centre", "node").distinct()
        pairs = pairs.withColumns({"low": F.least("centre", "node"), "high": F.greatest("centre", "node")})
        pairs = stored(pairs if compared is None else pairs.join(compared, ["low", "high"], "left_anti"), "pairs")
        compared = pairs.select("low", "high") if compared is None else compared.union(pairs.select("low", "high"))
        found = stored(_links(pairs.select("centre", "node"), sets), "links")
        if groups is not None and found.isEmpty():
            return groups
        links = found if links is None else links.unionByName(found)
        # Each text keeps one link; its other partners are linked with that one, which leaves few edges.
        least = links.groupBy("b").agg(F.min("a").alias("least"))
        edges = least.select(F.col("b").alias("a"), F.col("least").alias("b")).union(links.join(least, "b").where("a != least").select("a", "least").distinct())
        groups = connected_components(edges)
        buckets = buckets.select("band", "node", "size")


def group_near_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_shingles``, ``component_id`` (the smallest id of its
    group) and ``kept``, whether that is its own id."""
    rows = stored(_signed_rows(df, key, text), "signed")
    full = rows.where("size > 0")
    bands = full.select("node", "size", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("band")
    shared = stored(shared, "shared")
    held = full.select("node", "size", F.explode(_may_hold(shared, "band")("bands")).alias("band"))
    buckets = stored(held.join(shared, "band").distinct(), "buckets")
    marks = full.groupBy("node").agg(F.min("mark").alias("mark")).join(buckets.select("node").distinct(), "node", "left_semi")
    sets = stored(_sets_of(df, key, text, marks), "sets")
    groups = _linked_groups(buckets, sets)

    least = full.groupBy("node").agg(F.min("id").alias("id")).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = least.groupBy("component").agg(F.min("id").alias("component_id"))
    known = least.join(ids, "component").select("node", "component_id")
    found = full.join(known, "node").select("id", "size", "component_id")
    alone = rows.where("size = 0").select("id", "size", F.col("id").alias("component_id"))
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")
    return found.unionByName(alone).select(F.col("id").alias(key), F.col("size").alias("n_shingles"), "component_id", kept)


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_near_copies(spark.read.parquet(f"{base_dir}/documents.parquet"))
