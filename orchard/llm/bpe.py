"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a piece of text exactly one token can end its encoding: the one that an
automaton over all tokens finds ending there and that may stand after the last token of the
prefix before it. Two tokens may stand next to each other if encoding their joined text gives
them back. The table of last tokens is filled from left to right, and following it back from
the end gives the exact ids, without simulating merges.

The vocabulary file is that of a byte-level tokenizer in the JSON format of the ``tokenizers``
library. Special tokens in a text are encoded as such. Null and empty texts have no ids.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

#: How byte-level tokenizers cut a text before encoding.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_PIECES = 300_000


def byte_letters() -> list[str]:
    """The letter by which vocabulary files write each byte: itself if it can be seen, else from U+0100."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in seen else next(hidden)) for b in range(256)]


class Encoder(dict):
    """Encodes and decodes texts; as a dict it holds the ids of pieces seen lately, as bytes."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        ids, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        value = {c: b for b, c in enumerate(letters)}
        self.bytes_of = {i: bytes(value[c] for c in t) for t, i in ids.items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(merges)}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for r, (a, b) in enumerate(merges):
            self.made_of.setdefault(ids[a + b], (r, ids[a], ids[b]))
        self.tokens = ahocorasick.Automaton()
        for i, t in self.bytes_of.items():
            if len(t) == 1 or i in self.made_of:
                self.tokens.add_word(t.decode("latin-1"), (len(t), i))
        self.tokens.make_automaton()
        self.neighbours: dict[int, bool] = {}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def may_follow(self, left: int, right: int) -> bool:
        """Whether encoding the joined text of two tokens gives the same two tokens.

        Undoes the merges of both tokens from the latest to the earliest. At each moment the two
        parts that meet must not have a merge that would have come before the one undone last.
        """
        whole, first, free = left << 32 | right, len(self.rank), True
        while True:
            if self.rank.get((left, right), first) < first:
                free = False
                break
            a, b = self.made_of.get(left), self.made_of.get(right)
            if a is None and b is None:
                break
            if b is None or (a is not None and a[0] > b[0]):
                first, left = a[0], a[2]
            else:  # of equal merges the left one comes first, so an equal one between the two wins here
                first, right = b[0] + 1, b[1]
        if len(self.neighbours) > CACHED_PIECES:
            self.neighbours.clear()
        self.neighbours[whole] = free
        return free

    def __missing__(self, piece: str) -> bytes:
        text = piece.encode().decode("latin-1")  # a character per byte
        last, begins, neighbours = [-1] * (len(text) + 1), [0] * (len(text) + 1), self.neighbours
        for end, (length, token) in self.tokens.iter(text):
            if last[end + 1] < 0:
                begin = end + 1 - length
                if begin:
                    before = last[begin]
                    if (free := neighbours.get(before << 32 | token)) is None:
                        free = self.may_follow(before, token)
                    if not free:
                        continue
                last[end + 1], begins[end + 1] = token, begin
        found, at = [], len(text)
        while at:
            found.append(last[at])
            at = begins[at]
        found.reverse()
        if len(self) > CACHED_PIECES:
            self.clear()
        self[piece] = out = array("I", found).tobytes()
        return out

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if self.parts and any(t in text for t in self.special):
            return b"".join(self.special[p].to_bytes(4, "little") if p in self.special else self.encode(p) for p in self.parts.split(text) if p)
        return b"".join([self[p] for p in PIECES.findall(text)])

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_encoders: dict[str, Encoder] = {}


def _encoder(name: str) -> Encoder:
    """One encoder per Python worker, from a file that Spark has sent to it."""
    if name not in _encoders:
        with open(SparkFiles.get(name), encoding="utf-8") as f:
            _encoders[name] = Encoder(f.read())
    return _encoders[name]


def encode_texts(df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", keep_ids: bool = True) -> DataFrame:
    """One row per text: its key, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``ids``.

    ``vocabulary`` is the path of a vocabulary file on the driver; Spark sends it to the workers.
    The digests are of the ids as little-endian unsigned 32-bit integers and of the text decoded
    from them, as UTF-8.
    """
    df.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            keys = batch.column(0)
            for low in range(0, batch.num_rows, 1000):  # ids of few texts at a time
                texts = batch.column(1).slice(low, 1000)
                ids = [encoder.encode(t.as_py() or "") for t in texts]
                columns = {
                    key: keys.slice(low, 1000),
                    "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                    "decoded_sha256": pa.array([hashlib.sha256(encoder.decode(i).encode()).hexdigest() for i in ids]),
                }
                if keep_ids:
                    columns["ids"] = pa.array([np.frombuffer(i, "<u4").astype(np.int32) for i in ids], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return df.select(key, text).mapInArrow(encode, schema + ", ids array<int>" * keep_ids)


def document_tokens(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), vocabulary, keep_ids=False)
