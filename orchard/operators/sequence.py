"""Order-dependent operators on long series, written so that no task holds a whole series.

A window partitioned only by series key puts every row of a series in one task; one hot
series then decides the run time of the whole job and can exceed executor memory. The
operators here split each series into bounded pieces instead:

- ``series_positions`` numbers rows within (key, bucket) pieces and adds the row counts of
  the earlier buckets, taken from a small per-bucket count table, to get a gap-free 0-based
  position per series.
- ``with_halo_blocks`` cuts positions into fixed-size blocks and copies the last ``halo``
  rows of each block into the next one, so a trailing frame of up to ``halo`` rows can be
  evaluated per (key, block) with ordinary window functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_COL = "_block"
HALO_COL = "_is_halo"


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts`` (monotone in ``ts``)."""
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(bucket_seconds * 1_000_000)).cast(
        "long"
    )


def bucket_offsets(df: DataFrame, keys: Sequence[str], bucket_col: str) -> DataFrame:
    """Per (key, bucket): rows in the bucket and rows in all earlier buckets of the key.

    The input is aggregated to one row per bucket first, so the window here runs over a
    table that is smaller than the data by the bucket size.
    """
    counts = df.groupBy(*keys, bucket_col).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    w = Window.partitionBy(*keys).orderBy(bucket_col)
    return counts.withColumn("_offset", F.sum("_bucket_rows").over(w) - F.col("_bucket_rows"))


def series_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket_col: str,
    pos_col: str = "pos",
) -> DataFrame:
    """Add ``pos``, the 0-based rank of each row within its key by ``order_cols``.

    ``bucket_col`` must be non-decreasing in ``order_cols`` (for example a time bucket of
    the ordering timestamp). Rows are ranked within (key, bucket), and the bucket's offset
    is joined in from ``bucket_offsets``. Ties in ``order_cols`` must not occur.
    """
    offsets = bucket_offsets(df, keys, bucket_col).drop("_bucket_rows")
    w = Window.partitionBy(*keys, bucket_col).orderBy(*order_cols)
    ranked = df.withColumn("_rn", F.row_number().over(w))
    return (
        ranked.join(offsets, [*keys, bucket_col], "inner")
        .withColumn(pos_col, (F.col("_offset") + F.col("_rn") - 1).cast("long"))
        .drop("_rn", "_offset")
    )


def with_halo_blocks(df: DataFrame, pos_col: str, block_rows: int, halo: int) -> DataFrame:
    """Assign rows to blocks of ``block_rows`` positions, copying the last ``halo`` rows of
    each block into the next block as halo rows (``_is_halo`` true).

    A window partitioned by (key, ``_block``) and ordered by ``pos_col`` then sees, for every
    own row, up to ``halo`` preceding rows of the same series. Drop halo rows afterwards.
    Each row is emitted once or twice by a generator, in one pass, with no self-join.
    """
    if halo > block_rows:
        raise ValueError("halo must not exceed block_rows")
    block = F.floor(F.col(pos_col) / F.lit(block_rows)).cast("long")
    in_tail = (F.col(pos_col) % F.lit(block_rows)) >= F.lit(block_rows - halo)
    targets = F.when(in_tail & F.lit(halo > 0), F.array(block, block + 1)).otherwise(
        F.array(block)
    )
    return (
        df.withColumn(BLOCK_COL, F.explode(targets))
        .withColumn(HALO_COL, F.col(BLOCK_COL) != block)
    )
