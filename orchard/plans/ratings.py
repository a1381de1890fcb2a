"""Rating events: validation, quarantine, latest-rating upsert, incremental merge and profiles.

A rating event is valid when its rating is a whole star 1..5, it has a time, and its movie is
in the catalogue. The clean table keeps, per user and movie, the valid event with the largest
``rated_at`` (then the larger rating). That rule is a ``max`` over ``(rated_at, rating)``, so
the upsert is associative: merging batches in any order, or merging a batch twice, gives the
same table as cleaning everything at once.

Scale notes: repeated events collapse in the map-side partial aggregate; the catalogue check
is a semi join after the upsert (one featured movie holds a large share of all rows, so the
catalogue side is broadcast when its measured size allows, and adaptive skew handling splits
the hot movie otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.functions.keyed_random import uniform
from orchard.operators.upsert import KeyedTable, latest_per_key
from orchard.session import fresh_path
from orchard.sources.sinks import store
from orchard.sources.tables import read_table

# Unix time of 2023-01-01 00:00:00 UTC: the cut between the first and the later batch.
SECOND_BATCH_FROM = 1672531200

CLEAN_RATING_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.LongType()),
    ]
)
RATING_COLS = CLEAN_RATING_SCHEMA.names
PAIR = ["user_id", "movie_id"]


def row_valid(rating: F.Column, rated_at: F.Column) -> F.Column:
    return rating.isNotNull() & rating.between(1, 5) & rated_at.isNotNull()


def catalogue_ids(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id").where(F.col("movie_id").isNotNull())


def clean_ratings(events: DataFrame, movies: DataFrame) -> DataFrame:
    """The clean ratings table: one row per user and movie that has a valid event."""
    valid = events.where(row_valid(F.col("rating"), F.col("rated_at"))).select(*RATING_COLS)
    return latest_per_key(valid, PAIR, ["rated_at", "rating"], []).join(catalogue_ids(movies), "movie_id", "left_semi").select(*RATING_COLS)


def quarantine_ratings(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct rejected events with the first failed check: bad_rating, no_time, unknown_movie."""
    known = catalogue_ids(movies).distinct().withColumn("_known", F.lit(True))
    checked = events.select(*RATING_COLS).join(known, "movie_id", "left")
    reason = (
        F.when(F.col("rating").isNull() | ~F.col("rating").between(1, 5), F.lit("bad_rating"))
        .when(F.col("rated_at").isNull(), F.lit("no_time"))
        .when(F.col("_known").isNull(), F.lit("unknown_movie"))
    )
    return (
        checked.select(*RATING_COLS, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def ratings_table(path: str) -> KeyedTable:
    """The stored clean ratings at ``path``: merge clean events into it, read the latest of each pair."""
    return KeyedTable(path, CLEAN_RATING_SCHEMA, PAIR, ["rated_at", "rating"])


def split_ratings(clean: DataFrame, seed: int = 1, train_weight: float = 0.8) -> DataFrame:
    """Add ``split``: train when u(seed, user_id, movie_id) < train share, else validation.

    The draw depends only on the seed and the pair, so sides are stable under any
    repartitioning, row order or retry.
    """
    u = uniform(seed, "user_id", "movie_id")
    return clean.withColumn("split", F.when(u < F.lit(train_weight), F.lit("train")).otherwise(F.lit("validation")))


def id_ranges(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.min("user_id").alias("min_user_id"),
        F.max("user_id").alias("max_user_id"),
        F.min("movie_id").alias("min_movie_id"),
        F.max("movie_id").alias("max_movie_id"),
        F.countDistinct("user_id").alias("distinct_users"),
        F.countDistinct("movie_id").alias("distinct_movies"),
    )


def rating_levels(clean: DataFrame) -> DataFrame:
    return clean.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def rating_baselines(clean: DataFrame) -> DataFrame:
    """Constant-prediction baselines, derived from the counts of the five rating levels.

    One aggregation over the ratings gives at most five rows; the mean, median, MAE of the
    median and RMSE of the mean all follow from those counts exactly.
    """
    levels = rating_levels(clean)
    packed = levels.agg(
        F.sum("n").alias("n"),
        F.sort_array(F.collect_list(F.struct("rating", "n"))).alias("levels"),
    )
    n = F.col("n")
    mean = F.aggregate("levels", F.lit(0.0), lambda acc, x: acc + x["rating"] * x["n"].cast("double")) / n
    with_mean = packed.withColumn("mean_rating", mean)
    cum = F.transform(
        "levels",
        lambda x, i: F.struct(
            x["rating"].alias("rating"),
            F.aggregate(F.slice("levels", 1, i + 1), F.lit(0).cast("long"), lambda a, y: a + y["n"]).alias("cum"),
        ),
    )
    median = F.element_at(F.filter(cum, lambda x: x["cum"] * 2 >= n), 1)["rating"]
    with_median = with_mean.withColumn("median_rating", median)
    mae = (
        F.aggregate(
            "levels",
            F.lit(0.0),
            lambda acc, x: acc + F.abs(x["rating"] - F.col("median_rating")) * x["n"].cast("double"),
        )
        / n
    )
    sq = (
        F.aggregate(
            "levels",
            F.lit(0.0),
            lambda acc, x: acc
            + (x["rating"] - F.col("mean_rating")) * (x["rating"] - F.col("mean_rating")) * x["n"].cast("double"),
        )
        / n
    )
    return with_median.select(
        "n",
        "mean_rating",
        F.col("median_rating").cast("int").alias("median_rating"),
        mae.alias("mae_median"),
        F.sqrt(sq).alias("rmse_mean"),
    )


def user_item_samples(clean: DataFrame) -> DataFrame:
    """Training samples: features [user_id, movie_id], label [rating]."""
    return clean.select(
        "user_id",
        "movie_id",
        F.array("user_id", "movie_id").alias("features"),
        F.array("rating").alias("label"),
    )


# ---------------------------------------------------------------------------
# Jobs of (spark, base_dir)
# ---------------------------------------------------------------------------


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "movie_ratings"), read_table(spark, base_dir, "movies")


def clean_ratings_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_ratings(*_inputs(spark, base_dir))


def ratings_clean_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the rating events and store the clean table."""
    return store(clean_ratings_from(spark, base_dir), "clean-ratings")


def ratings_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the rejected rating events with their reason."""
    return store(quarantine_ratings(*_inputs(spark, base_dir)), "quarantined-ratings")


def ratings_incremental_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the events before 2023 as a clean table, then merge the later ones into it."""
    events, movies = _inputs(spark, base_dir)
    first = F.col("rated_at").isNull() | (F.col("rated_at") < F.lit(SECOND_BATCH_FROM))
    table = ratings_table(fresh_path(spark, "ratings"))
    table.merge(clean_ratings(events.where(first), movies))
    table.merge(clean_ratings(events.where(~first), movies))
    return table.read(spark)


def rating_id_ranges_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return id_ranges(clean_ratings_from(spark, base_dir))


def rating_levels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_levels(clean_ratings_from(spark, base_dir))


def ratings_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_ratings(clean_ratings_from(spark, base_dir))


def user_item_samples_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_item_samples(clean_ratings_from(spark, base_dir))


def rating_baselines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_baselines(clean_ratings_from(spark, base_dir))
