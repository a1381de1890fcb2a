"""Keyed upserts into a Parquet table that only grows.

A ``KeyedTable`` reads as one row per key. ``merge`` appends a batch of changes, and ``read``
keeps the winning row of each key: the one with the largest ``order_cols``, compared in order.
No stored file is ever replaced, so a merge that stops part way loses nothing. The winner is a
maximum, so merging the same batch again leaves the table unchanged (for example when a
streaming micro-batch is replayed after a failure), and the order of merges does not matter.

A merge costs as much as its batch, whatever the size of the table. Reading groups the rows by
key; ``copy_to`` writes a table without the rows that no longer count, for when many changes
have come together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY = "day"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order_cols`` (then largest values)."""
    payload = [*order_cols, *[c for c in value_cols if c not in order_cols]]
    best = df.groupBy(*keys).agg(F.max(F.struct(*payload)).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])


class KeyedTable:
    """``time_col``, one of the keys, splits the table into folders by day."""

    def __init__(self, path: str, schema: T.StructType, keys: Sequence[str], order_cols: Sequence[str], time_col: str | None = None):
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.order_cols = list(order_cols)
        self.time_col = time_col

    def create(self, spark: SparkSession) -> KeyedTable:
        """Make sure that the table exists; one that does stays as it is."""
        self.merge(spark.createDataFrame([], self.schema))
        return self

    def merge(self, changes: DataFrame) -> None:
        rows = changes.select(*self.schema.names)
        if self.time_col:
            rows = rows.withColumn(DAY, F.to_date(self.time_col)).hint("rebalance", F.col(DAY))
        rows.write.mode("append").partitionBy(*[DAY] * bool(self.time_col)).parquet(self.path)

    def read(self, spark: SparkSession, touched: DataFrame | None = None) -> DataFrame:
        """The current rows; with ``touched``, only those of the days in its time column.

        The days of a batch reach the driver, which lists the table's folders anyway.
        """
        stored = T.StructType([*self.schema.fields, *[T.StructField(DAY, T.DateType())] * bool(self.time_col)])
        rows = spark.read.schema(stored).parquet(self.path)
        if touched is not None:
            days = touched.select(F.to_date(self.time_col).alias(DAY)).distinct().collect()
            rows = rows.where(F.col(DAY).isin([row[DAY] for row in days]))
        values = [name for name in self.schema.names if name not in self.keys]
        return latest_per_key(rows, self.keys, self.order_cols, values).select(*self.schema.names)

    def copy_to(self, spark: SparkSession, path: str) -> KeyedTable:
        """A new table at ``path`` that stores each key once."""
        copy = KeyedTable(path, self.schema, self.keys, self.order_cols, self.time_col)
        copy.merge(self.read(spark))
        return copy
