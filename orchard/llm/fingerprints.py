"""Document fingerprints: a bottom-k sketch of the hashes of a text's word shingles.

The sketch keeps the k smallest distinct hashes. Sketches of parts merge into the sketch of the
whole, and two sketches estimate resemblance, containment and distinct shingle counts. A
fingerprint is a string of 12 hexadecimal digits per hash in ascending order, so text order is
hash order and built-in functions can merge fingerprints.

Empty and null texts have the empty fingerprint; two empty fingerprints are alike (1.0), an
empty and a full one are not (0.0). Texts of 1 to 4 words have a single shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.llm.words import shingles, split_words, text_slices

HASHES = 128
_BITS, _DIGITS = 48, 12


def sketches(texts: pa.Array, size: int = HASHES) -> list[np.ndarray]:
    """The ``size`` smallest distinct shingle hashes of each text, ascending."""
    out = []
    for low, high in text_slices(texts):
        hashes, offsets = shingles(split_words(texts.slice(low, high - low)))
        hashes >>= np.uint64(64 - _BITS)
        out += [np.unique(hashes[a:b])[:size] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return out


def to_text(sketch: np.ndarray) -> str:
    return sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes().hex()


def from_text(fingerprint: str | None) -> np.ndarray:
    raw = np.frombuffer(bytes.fromhex(fingerprint or ""), np.uint8).reshape(-1, _BITS // 8)
    return np.pad(raw, ((0, 0), (2, 0))).copy().view(">u8").ravel().astype(np.uint64)


def merge(a: np.ndarray, b: np.ndarray, size: int = HASHES) -> np.ndarray:
    """The sketch of two parts together."""
    return np.union1d(a, b)[:size]


def distinct_shingles(sketch: np.ndarray, size: int = HASHES) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(sketch)) if len(sketch) < size else (size - 1) * 2.0**_BITS / (float(sketch[-1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray, size: int = HASHES) -> float:
    """Estimated share of the distinct shingles of both texts that both have."""
    both = merge(a, b, size)
    if not len(both):
        return 1.0
    return float(len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), both, assume_unique=True)) / len(both))


def containment(a: np.ndarray, b: np.ndarray, size: int = HASHES) -> float:
    """Estimated share of the distinct shingles of ``a`` that ``b`` has too."""
    if not len(a):
        return 1.0
    together = distinct_shingles(merge(a, b, size), size)
    return min(1.0, resemblance(a, b, size) * together / distinct_shingles(a, size))


def add_fingerprints(df: DataFrame, text: str = "text", name: str = "fingerprint", size: int = HASHES) -> DataFrame:
    """``df`` with the fingerprint of its column ``text``; a column called ``name`` is replaced."""

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([to_text(s) for s in sketches(texts, size)], pa.string())

    return df.withColumn(name, fingerprint(F.col(text)))


def merge_fingerprints(df: DataFrame, keys: list[str], name: str = "fingerprint", size: int = HASHES) -> DataFrame:
    """One fingerprint per key for the union of its rows' shingles.

    Each task ranks its own hashes before the shuffle, so a key with most of the rows sends
    ``size`` hashes per task. Keys whose texts are all empty get the empty fingerprint.
    """
    part = F.explode(F.expr(f"regexp_extract_all(`{name}`, '.{{{_DIGITS}}}', 0)"))
    order = Window.partitionBy(*keys).orderBy("_hash")
    smallest = (
        df.select(*keys, part.alias("_hash"))
        .withColumn("_rank", F.dense_rank().over(order))
        .where(F.col("_rank") <= size)
        .groupBy(*keys)
        .agg(F.array_join(F.array_sort(F.collect_set("_hash")), "").alias(name))
    )
    every = df.select(*keys).distinct().alias("k")
    same = [F.col(f"k.{c}").eqNullSafe(F.col(f"s.{c}")) for c in keys]
    return every.join(smallest.alias("s"), same, "left").select(*(f"k.{c}" for c in keys), F.coalesce(f"s.{name}", F.lit("")).alias(name))


def with_next(df: DataFrame, key: str, value: str, name: str = "next") -> DataFrame:
    """``df`` with ``value`` of the next row by descending ``key``; the last row gets the first's.

    Rows are dealt to ranges of the key. The first row of a range is also sent to the range
    before it, whose last row needs it, so no range is joined with another and one shuffle does.
    Null keys come last; rows with equal keys follow each other by ``value``.
    """
    spark: SparkSession = df.sparkSession
    order: Column = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)]
    row = df.select(order.alias("k")).agg(F.percentile_approx("k", steps, 100 * ranges), F.max("k")).first()
    last_keys = np.array(sorted({*(row[0] or []), row[1]} - {None}), np.int64)

    @F.pandas_udf("array<int>")
    def places(keys):
        import pandas as pd

        own = np.searchsorted(last_keys, keys.to_numpy())
        heads = last_keys[np.minimum(own, len(last_keys) - 1)] == keys.to_numpy()
        return pd.Series([[b, -1 - (b + 1) % len(last_keys)] if head else [b] for b, head in zip(own.tolist(), heads, strict=True)])

    place = F.col("_place")
    dealt = df.withColumn("_order", order).withColumn("_place", F.explode(places("_order")))
    dealt = dealt.withColumn("_guest", place < 0).withColumn("_place", F.when(place < 0, -1 - place).otherwise(place))
    following = Window.partitionBy("_place").orderBy("_guest", F.desc("_order"), value)
    return dealt.withColumn(name, F.lead(value).over(following)).where(~F.col("_guest")).drop("_order", "_place", "_guest")


def compare_edits(df: DataFrame, size: int = HASHES) -> DataFrame:
    """Fingerprints of each text and of a copy whose last third comes from the next document.

    ``df`` has ``doc_id`` and ``text``. The copy's last ``floor(n_chars / 3)`` characters are the
    first as many of the next document by descending id. ``near_edited`` and ``near_next`` are
    the resemblance to that copy and to the next document.
    """
    texts = df.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    pairs = (
        with_next(texts, "doc_id", "text")
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn("edited", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - third).cast("int")), F.substring("next", F.lit(1), third)))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, edited, following = (sketches(batch.column(c), size) for c in ("text", "edited", "next"))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_chars": batch.column("n_chars"),
                    "edited_sha256": [hashlib.sha256(t.as_buffer()).hexdigest() for t in batch.column("edited").cast(pa.large_binary())],
                    "fingerprint": [to_text(s) for s in own],
                    "edited_fingerprint": [to_text(s) for s in edited],
                    "near_edited": [resemblance(a, b, size) for a, b in zip(own, edited, strict=True)],
                    "near_next": [resemblance(a, b, size) for a, b in zip(own, following, strict=True)],
                    "distinct_shingles": [distinct_shingles(s, size) for s in own],
                }
            )

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, distinct_shingles double"
    return pairs.select("doc_id", "n_chars", "text", "edited", "next").mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and measure how its likeness falls with an edit."""
    return compare_edits(spark.read.parquet(f"{base_dir}/documents.parquet"))
