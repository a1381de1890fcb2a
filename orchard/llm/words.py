"""Words and word shingles of whole Arrow batches, as NumPy arrays.

A word is a run of ASCII letters and digits and of non-ASCII characters; A-Z count as a-z. In
UTF-8 that is a property of single bytes, so a batch is split and hashed in a few passes over
its bytes, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 18

#: Lower-cased byte for bytes of words, 0 for the bytes between words.
FOLD = np.zeros(256, np.uint8)
FOLD[128:] = np.arange(128, 256)
for _first, _last in (b"09", b"az", b"AZ"):
    FOLD[_first : _last + 1] = np.arange(_first, _last + 1)
FOLD[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of several texts; those of text i are ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA24BAED4963EE407)
    return x ^ (x >> np.uint64(32))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n <= 4 * SLICE_BYTES:  # tables for single huge texts are not kept
            _powers[base] = table
    return table[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together and the offset of each text; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes each; a longer text has a range of its own."""
    _, offsets = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(offsets, offsets[low] + most, "right")) - 1
        high = min(max(high, low + 1), len(texts))
        yield low, high
        low = high


def split_words(texts: pa.Array, fold: np.ndarray = FOLD) -> Words:
    """All words of the texts with a 64-bit hash and their byte range within all bytes.

    ``fold`` has a number for each byte, 0 if it stands between words."""
    data, offsets = text_bytes(texts)
    folded = fold[data]
    inside = folded != 0
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][full], offsets[1:][full] - 1
    begins[first] = inside[first]
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(folded * _power_table(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, in order, and the offsets of the texts.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(words.offsets)
    left = np.repeat(words.offsets[1:], counts) - np.arange(len(words.hashes))
    total = words.hashes.copy()
    for k in range(1, min(size, len(total) + 1)):
        more = words.hashes[k:] * np.uint64(pow(_BASE, k, 1 << 64))
        more[left[: len(more)] <= k] = 0
        total[: len(more)] += more
    kept = left >= np.minimum(np.repeat(counts, counts), size)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(total[kept]), np.concatenate(([0], np.cumsum(made)))
