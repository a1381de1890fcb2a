"""Table profiles: row count and each column's type and non-null count.

Each table is profiled with one aggregation (``count(*)`` plus ``count(col)`` for every
top-level column), so a table of any size is read once and reduced on the map side; the
one-row result is unpivoted into one row per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.sources.tables import RAW_TABLES, read_table


def _present(field: T.StructField) -> Column:
    """Null where the column is. Of a struct only the first number is read, not its other fields."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StructType):
        small = [f.name for f in field.dataType if isinstance(f.dataType, T.NumericType)]
        if small:
            return F.when(column.isNotNull(), F.hash(column[small[0]]))
    return column


def profile_table(name: str, df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    counts = df.select(*[_present(f).alias(f"_c{i}") for i, f in enumerate(fields)]).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(f"_c{i}").alias(f"_nn{i}") for i in range(len(fields))],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.lit(name).alias("table_name"), "_rows", F.explode(entries).alias("_e")).select(
        "table_name",
        "_e.column_name",
        "_e.data_type",
        F.col("_rows").alias("rows"),
        F.col("_e.non_null").alias("non_null"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(n, df) for n, df in tables.items()])


def table_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_tables({name: read_table(spark, base_dir, name) for name in RAW_TABLES})
