"""Repeatable random draws keyed by row identity.

``uniform(seed, key...)`` is the first 32 bits of ``md5("seed:key:...")`` divided by 2^32.
It depends only on the seed and the key, never on partitioning, row order or retries, so a
split or a sample is the same after a repartition or a lost executor. The same value is
computed by any engine with md5, which lets tests check it independently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def keyed_text(seed: int | str, *keys: Column | str | int) -> Column:
    parts: list[Column] = [F.lit(str(seed))]
    for k in keys:
        if isinstance(k, Column):
            parts.append(k.cast("string"))
        elif isinstance(k, int):
            parts.append(F.lit(str(k)))
        else:
            parts.append(F.col(k).cast("string"))
    return F.concat_ws(":", *parts)


def uniform(seed: int | str, *keys: Column | str | int) -> Column:
    """A draw in [0, 1) that depends only on ``seed`` and the key columns."""
    digest = F.md5(keyed_text(seed, *keys))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_POW_32)

