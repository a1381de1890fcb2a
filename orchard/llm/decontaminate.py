"""Benchmark decontamination by spaced seeds.

Every run of ``SPAN`` words of a benchmark item is hashed once per mask; a mask ignores some of
the positions, so a changed word there does not hide a match. Documents are hashed the same way
and joined with the benchmark's hashes. Around each hit, document and item are laid over each
other word by word, and the stretch with the most matching words counts: a document is
contaminated where at least ``MIN_WORDS`` words (or the whole item, if shorter) match with at
most one changed word in five.

Only document hashes whose bits are set in a filter made of all benchmark hashes reach the join.
The filter has a fixed size; a benchmark that fills it only makes the join larger.

Null and empty texts match nothing. Items of ``SHORT`` to ``SPAN`` - 1 words are found by their first
``SHORT`` words and must stand in the document as they are. Shorter items are everyday phrases and
match only texts that consist of them. Repeated items count as the one with the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.bit_filter import build_filter, may_hold
from orchard.llm.words import mix, split_words, text_slices
from orchard.session import fresh_path

SPAN = 12
#: 1: the word counts, 0: it may differ. Each mask bears changed words that the others do not.
MASKS = ("111011011011", "110111101101", "101101110111")
#: Fewest words of an item that is looked for inside documents.
SHORT = 8
MIN_WORDS = 13
CONTEXT = 48


def seeds(hashes: np.ndarray, offsets: np.ndarray, masks: tuple[str, ...] = MASKS) -> tuple[np.ndarray, np.ndarray]:
    """For each mask a row of hashes, one per run of words, and where the runs begin.

    A text shorter than the masks has a single run: all its words.
    """
    span, counts = len(masks[0]), np.diff(offsets)
    left = np.repeat(offsets[1:], counts) - np.arange(len(hashes))
    at = np.flatnonzero(left >= np.minimum(np.repeat(counts, counts), span))
    padded = np.concatenate((hashes, np.zeros(span, np.uint64)))
    rows = []
    for i, mask in enumerate(masks):
        total = np.full(len(at), i + 1, np.uint64)
        for k, bit in enumerate(mask):
            if bit == "1":
                total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(left[at] > k, padded[at + k], 0)
        rows.append(mix(total))
    return np.array(rows, np.uint64).reshape(len(masks), len(at)), at


def document_seeds(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All seeds of the texts, those for short items too, and the places where they begin."""
    spaced, at = seeds(hashes, offsets)
    whole, short_at = seeds(hashes, offsets, ("1" * SHORT,))
    return np.concatenate((spaced.ravel(), whole[0])), np.concatenate((np.tile(at, len(spaced)), short_at))


def longest_overlap(same: np.ndarray) -> tuple[int, int, int]:
    """The stretch with the most matches when each mismatch takes back four: first, end, matches."""
    if not same.any():
        return 0, 0, 0
    sums = np.concatenate(([0], np.cumsum(np.where(same, 1, -4))))
    gain = sums - np.minimum.accumulate(sums)
    end = int(gain.argmax())
    first = int(np.flatnonzero(sums[: end + 1] == sums[: end + 1].min())[-1])
    return first, end, int(same[first:end].sum())


def _word_rows(df: DataFrame, key: str, text: str) -> DataFrame:
    """Each text's seed hashes (``seed``) with their places (``place``), and its word hashes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column(1)):
                words = split_words(batch.column(1).slice(low, high - low))
                hashes, at = seeds(words.hashes, words.offsets)
                cuts = np.searchsorted(at, words.offsets)
                whole, short_at = seeds(words.hashes, words.offsets, ("1" * SHORT,))
                first, counts = np.searchsorted(short_at, words.offsets[:-1]), np.diff(words.offsets)
                short = [whole[0, a : a + 1] if 0 < n < SPAN else whole[0, :0] for a, n in zip(first, counts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(low, high - low),
                        pa.array([np.append(hashes[:, a:b].ravel(), s).view(np.int64) for a, b, s in zip(cuts[:-1], cuts[1:], short, strict=True)], pa.list_(pa.int64())),
                        pa.array([words.hashes[a:b].view(np.int64) for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)], pa.list_(pa.int64())),
                    ],
                    ["item_id", "seeds", "item_words"],
                )

    return df.select(key, text).mapInArrow(rows, f"item_id {df.schema[key].dataType.simpleString()}, seeds array<long>, item_words array<long>")


def _hits(documents: DataFrame, key: str, text: str, bits) -> DataFrame:
    """Stretches of documents around possible hits: the hits' seeds and places, and the words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = bits.value
        for batch in batches:
            out: list[tuple] = []
            for low, high in text_slices(batch.column(1)):
                words = split_words(batch.column(1).slice(low, high - low))
                hashes, at = document_seeds(words.hashes, words.offsets)
                kept = np.flatnonzero(may_hold(known, hashes))
                if not len(kept):
                    continue
                kept = kept[np.argsort(at[kept], kind="stable")]
                places, found = at[kept], hashes[kept]
                owner = np.searchsorted(words.offsets, places, "right") - 1
                for part in np.split(np.arange(len(places)), np.flatnonzero((np.diff(owner) != 0) | (np.diff(places) > SPAN)) + 1):
                    begin, end = words.offsets[owner[part[0]]], words.offsets[owner[part[0]] + 1]
                    first, last = max(begin, places[part[0]] - CONTEXT), min(end, places[part[-1]] + SPAN + CONTEXT)
                    out.append((low + owner[part[0]], first - begin, found[part].view(np.int64), (places[part] - first).astype(np.int32), words.hashes[first:last].view(np.int64)))
            if out:
                rows, firsts, found, places, near = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(firsts, pa.int64()), pa.array(found, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32())), pa.array(near, pa.list_(pa.int64()))],
                    ["doc_id", "first_word", "seeds", "places", "words"],
                )

    schema = f"doc_id {documents.schema[key].dataType.simpleString()}, first_word long, seeds array<long>, places array<int>, words array<long>"
    return documents.select(key, text).mapInArrow(find, schema)


def find_overlaps(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Contaminated stretches: ``doc_id``, ``item_id``, ``first_word``, ``end_word``, ``matched``.

    Words are counted from 0 in the document; ``matched`` is the number of equal words. A
    document has one row per item and alignment.
    """
    spark = documents.sparkSession
    items = benchmark.where(F.col(item_text).isNotNull()).groupBy(item_text).agg(F.min(item).alias(item))
    path = fresh_path(spark, "benchmark-words")
    _word_rows(items, item, item_text).write.parquet(path)
    items = spark.read.parquet(path)
    runs = F.greatest(F.size("item_words") - SPAN + 1, F.lit(1))
    known = items.select("item_id", runs.alias("runs"), F.posexplode("seeds").alias("n", "seed")).select("item_id", "seed", F.expr("n % runs").cast("int").alias("item_place"))
    path = fresh_path(spark, "benchmark-hits")
    _hits(documents, key, text, spark.sparkContext.broadcast(build_filter(known, "seed"))).write.parquet(path)
    near = spark.read.parquet(path).withColumn("stretch", F.xxhash64("doc_id", "first_word"))

    hits = near.select("stretch", F.explode(F.arrays_zip("seeds", "places")).alias("h")).select("stretch", F.col("h.seeds").alias("seed"), F.col("h.places").alias("place"))
    aligned = hits.join(known, "seed").select("stretch", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    pairs = aligned.join(near.select("stretch", "doc_id", "first_word", "words"), "stretch").join(items.select("item_id", "item_words"), "item_id")

    @F.pandas_udf("struct<first:int,end:int,matched:int>")
    def overlap(words, item_words, shifts):
        import pandas as pd

        found = []
        for own, other, shift in zip(words, item_words, shifts, strict=True):
            low, high = max(0, shift), min(len(own), shift + len(other))
            first, end, matched = longest_overlap(own[low:high] == other[low - shift : high - shift])
            enough = matched >= min(MIN_WORDS, len(other))
            found.append((low + first, low + end, matched if enough else 0))
        return pd.DataFrame(found, columns=["first", "end", "matched"])

    return (
        pairs.withColumn("found", overlap("words", "item_words", "shift"))
        .where("found.matched > 0")
        .selectExpr("doc_id", "item_id", "first_word + found.first as first_word", "first_word + found.end as end_word", "cast(found.matched as long) as matched")
        .distinct()
    )


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stretch of a document that repeats a benchmark item."""
    return find_overlaps(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
