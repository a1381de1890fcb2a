"""A filter of hashes, of bounded size: tells which rows cannot have a partner before they are shuffled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
MOST_BITS = 1 << 30
#: Where the second bit's number begins in a hash.
SECOND = 30


def filter_bits(expected: int) -> int:
    """The size of a filter for about ``expected`` hashes: sixteen bits each, so that it holds back 98% of others."""
    return min(MOST_BITS, max(BITS, 1 << (16 * expected - 1).bit_length()))


def build_filter(hashes: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """Two of ``bits`` bits, a power of two, for each value of ``column`` (long).

    At most ``bits`` / 64 numbers reach the driver.
    The more hashes, the more bits are set and the less the filter holds back; it never holds
    back a hash that it was built from.
    """
    slots = hashes.select(F.explode(F.expr(f"array(`{column}` & {bits - 1}, shiftright(`{column}`, {SECOND}) & {bits - 1})")).alias("b"))
    words = slots.groupBy(F.expr("cast(shiftright(b, 6) as int)").alias("w")).agg(F.bit_or(F.expr("shiftleft(1L, cast(b & 63 as int))")).alias("bits"))
    found, held = words.toArrow(), np.zeros(bits // 64, np.uint64)
    held[found["w"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return held


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each unsigned 64-bit hash, whether the filter may have been built from it."""
    last = np.uint64(64 * len(bits) - 1)
    slots = hashes & last, (hashes >> np.uint64(SECOND)) & last
    first, second = ((bits[s >> np.uint64(6)] >> (s & np.uint64(63))) & np.uint64(1) != 0 for s in slots)
    return first & second
