"""Readers for raw files: headed CSV series, delimited rating files and image files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SERIES_CSV_SCHEMA = "timestamp string, value long"
RATINGS_SCHEMA = "user_id long, item_id long, rating int"


def read_series_csv(spark: SparkSession, path: str, schema: str = SERIES_CSV_SCHEMA) -> DataFrame:
    """A headed CSV of reading time and value, read with a declared schema (no inference).
    Malformed lines become nulls and are left to validation."""
    return spark.read.option("header", True).option("mode", "PERMISSIVE").schema(schema).csv(path)


def read_ratings(spark: SparkSession, path: str, sep: str = "::", schema: str = RATINGS_SCHEMA) -> DataFrame:
    """Rating triples from delimited text files; the separator is a parameter."""
    return spark.read.option("sep", sep).schema(schema).csv(path)


def read_images(
    spark: SparkSession, path: str, drop_invalid: bool = True, partitions: int | None = None
) -> DataFrame:
    """Image files (a file, a folder or a glob) decoded by Spark's image source into its
    image struct (BGR bytes). Undecodable files are dropped, or kept with -1 sizes when
    ``drop_invalid`` is false. ``partitions`` spreads the decoded rows for heavy work."""
    df = spark.read.format("image").option("dropInvalid", drop_invalid).load(path)
    return df.repartition(partitions) if partitions else df


def with_origin(images: DataFrame, image_col: str = "image") -> DataFrame:
    """Lift the image path to its own ``origin`` column (no pixel data is touched)."""
    return images.withColumn("origin", F.col(f"{image_col}.origin"))
