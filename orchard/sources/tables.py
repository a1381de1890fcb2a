"""Raw table readers with declared schemas.

Every raw input is read with an explicit schema, so a file with a drifted or missing column
fails loudly instead of being silently re-typed, and so Spark can prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Spark's image struct, as written by the image data source.
IMAGE_TYPE = T.StructType(
    [
        T.StructField("origin", T.StringType(), True),
        T.StructField("height", T.IntegerType(), True),
        T.StructField("width", T.IntegerType(), True),
        T.StructField("nChannels", T.IntegerType(), True),
        T.StructField("mode", T.IntegerType(), True),
        T.StructField("data", T.BinaryType(), True),
    ]
)

IMAGE_DDL = "struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>"

TABLE_SCHEMAS: dict[str, str] = {
    "ride_counts": (
        "zone string, timestamp string, value bigint, source_file string, ingested_at timestamp_ntz"
    ),
    "movie_ratings": "user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "photos": f"photo_id bigint, image {IMAGE_DDL}",
    "videos": (
        "video_id bigint, uri string, fps double, width int, height int, n_frames bigint, "
        "recorded_at timestamp_ntz"
    ),
    "video_frames": f"video_id bigint, frame_no bigint, image {IMAGE_DDL}",
    "frame_boxes": "video_id bigint, frame_no bigint, class_id int, x1 int, y1 int, x2 int, y2 int",
    "object_classes": "class_id int, class_name string",
    "training_scalars": (
        "run_id string, phase string, tag string, iteration bigint, value double, "
        "wall_time timestamp_ntz"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
}

RAW_TABLES = (
    "ride_counts",
    "movie_ratings",
    "movies",
    "photos",
    "videos",
    "video_frames",
    "object_classes",
    "training_scalars",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))
