"""Line deduplication over all chunks of two lines in a row.

Every line that is not blank makes a chunk with the next such line, so a passage of two or more
lines has the same chunks wherever it stands, whatever is around it. Blank lines between them do
not matter. A chunk that stands in several places is kept where it comes first (by document id,
then by place) and its lines are removed elsewhere, after their bytes were compared. Each removed
line is still there in an earlier place.

Single lines are never removed, and of a line that is repeated in a row two stay. Null texts stay
null. Rows with the same id and the same text count as one row: all of them get the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.bit_filter import build_filter, may_hold
from orchard.llm.columns import free_name
from orchard.llm.words import mix
from orchard.session import fresh_path

_BASE = 0x9E3779B97F4A7C15


def _hash(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little")


def written_lines(text: bytes) -> tuple[list[bytes], list[int]]:
    """All lines of the text, and the places of those that are not blank."""
    lines = text.split(b"\n")
    return lines, [i for i, line in enumerate(lines) if line.strip()]


def _chunk_rows(rows: DataFrame, bits=None) -> DataFrame:
    """Chunks of two lines: row, place and hash; with a filter only those it may hold, with text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, places, hashes, found = [], [], [], []
            for i, text in enumerate(batch.column("text").cast(pa.large_binary())):
                lines, written = written_lines(text.as_py() or b"")
                if len(written) < 2:
                    continue
                own = np.array([_hash(lines[k]) for k in written], np.uint64)
                both = mix(own[:-1] * np.uint64(_BASE) + own[1:])
                kept = np.arange(len(both)) if bits is None else np.flatnonzero(may_hold(bits.value, both))
                owners.append(np.full(len(kept), i))
                places.append(kept)
                hashes.append(both[kept])
                if bits is not None:
                    found += [lines[written[k]] + b"\n" + lines[written[k + 1]] for k in kept.tolist()]
            if not owners:
                continue
            taken = pa.array(np.concatenate(owners), pa.int64())
            columns = [batch.column("id").take(taken), batch.column("row").take(taken), pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(hashes).view(np.int64))]
            if bits is not None:
                columns.append(pa.array(found, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "row", "place", "hash", "chunk"][: len(columns)])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, row long, place int, hash long"
    return rows.mapInArrow(cut, schema + ", chunk binary" * (bits is not None))


def repeated_chunks(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Chunks to remove: ``id`` and ``row`` of the text, ``places`` of its chunks.

    A place is the number of the chunk's first line, without blank lines. A chunk that shares a
    line with its own first place is no copy of it.

    Hashes are counted first. Only chunks whose hash occurs twice are moved with their text;
    grouping by the text compares the bytes, and each task groups its own chunks before the
    shuffle, so that a chunk in most of the texts does not gather in one task.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).alias("id"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    repeated = _chunk_rows(rows).groupBy("hash").count().where("count > 1")
    path = fresh_path(spark, "repeated-chunks")
    _chunk_rows(rows, spark.sparkContext.broadcast(build_filter(repeated, "hash"))).write.parquet(path)
    found = spark.read.parquet(path)
    place = F.struct("id", "row", "place")
    first = found.groupBy("hash", "chunk").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    beside = F.struct(F.col("first.id").alias("id"), F.col("first.row").alias("row"), (F.col("first.place") + 1).alias("place"))
    later = found.join(first, ["hash", "chunk"]).where((place != F.col("first")) & (place != beside))
    return later.groupBy("id", "row").agg(F.collect_set("place").alias("places"))


def remove_repeated_chunks(df: DataFrame, key: str = "doc_id", text: str = "text", count: str = "removed_lines") -> DataFrame:
    """``df`` without the chunks that stand elsewhere before, and with the removed lines in ``count`` (long).

    A column of ``df`` that is called like ``count`` is replaced; all others are kept as they are.
    """
    own_id, own_row, drop, new = (free_name(df, name) for name in ("_id", "_row", "_places", "_new"))
    gone = repeated_chunks(df, key, text).select(F.col("id").alias(own_id), F.col("row").alias(own_row), F.col("places").alias(drop))

    @F.pandas_udf("struct<text:string,lines:long>")
    def without(texts, places):
        import pandas as pd

        out = []
        for own, drop in zip(texts, places, strict=True):
            if own is None or drop is None:
                out.append((own, 0))
                continue
            lines, written = written_lines(own.encode())
            gone = {i for k in drop.tolist() for i in range(written[k], written[k + 1] + 1)}
            ended = [line + b"\n" for line in lines[:-1]] + lines[-1:]
            out.append((b"".join(line for i, line in enumerate(ended) if i not in gone).decode(), len(gone)))
        return pd.DataFrame(out, columns=["text", "lines"])

    same = F.col(key).eqNullSafe(F.col(own_id)) & (F.xxhash64(key, text) == F.col(own_row))
    joined = df.drop(count).join(gone, same, "left")
    changed = joined.withColumn(new, F.when(F.col(drop).isNotNull(), without(text, drop)))
    columns = [F.when(F.col(drop).isNotNull(), F.col(f"{new}.text")).otherwise(F.col(text)).alias(text) if c == text else F.col(f"`{c}`") for c in df.columns if c != count]
    return changed.select(*columns, F.coalesce(f"{new}.lines", F.lit(0)).alias(count))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages of lines that an earlier document has."""
    return remove_repeated_chunks(spark.read.parquet(f"{base_dir}/documents.parquet"))
