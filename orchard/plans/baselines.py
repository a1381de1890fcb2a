"""Quick baselines fitted with MLlib: a linear forecaster and matrix-factorisation ratings.

Both are separate from the neural models and give the level any trained model must beat.
MLlib fits them with distributed aggregations: the linear model sums the normal equations
(a 151 x 151 matrix) over all training windows, and ALS alternates least-squares solves over
user and item blocks.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.plans.anomaly import forecast_windows
from orchard.plans.ratings import clean_ratings_from, split_ratings
from orchard.plans.readings import staged_standardized_series
from orchard.session import checkpoint_root
from orchard.sources.tables import read_table


def flat_features(x: F.Column) -> F.Column:
    return array_to_vector(F.flatten(x))


def fit_linear_forecaster(windows: DataFrame):
    """Least squares with intercept over the flattened windows of the training split."""
    train = windows.where(F.col("split") == "train").select(flat_features(F.col("x")).alias("features"), F.col("y").alias("label"))
    return LinearRegression(solver="normal", regParam=0.0, fitIntercept=True, standardization=False).fit(train)


def linear_forecasts(windows: DataFrame, model) -> DataFrame:
    scored = model.transform(windows.withColumn("features", flat_features(F.col("x"))))
    return scored.select("zone", "target_pos", "split", "y", F.col("prediction").cast("double").alias("prediction"))


def fit_als(train: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 1):
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol="user_id",
        itemCol="movie_id",
        ratingCol="rating",
        coldStartStrategy="nan",
        seed=seed,
        checkpointInterval=5,
    )
    return als.fit(train.select(F.col("user_id").cast("int"), F.col("movie_id").cast("int"), F.col("rating").cast("float")))


def als_predictions(pairs: DataFrame, model) -> DataFrame:
    """Predicted rating per pair; null when the user or movie had no training rating."""
    scored = model.transform(pairs.withColumn("_u", F.col("user_id").cast("int")).withColumn("_m", F.col("movie_id").cast("int")).drop("user_id", "movie_id").withColumnRenamed("_u", "user_id").withColumnRenamed("_m", "movie_id"))
    p = F.col("prediction").cast("double")
    return scored.select(
        F.col("user_id").cast("long").alias("user_id"),
        F.col("movie_id").cast("long").alias("movie_id"),
        "rating",
        F.when(F.isnan(p), F.lit(None).cast("double")).otherwise(p).alias("prediction"),
    )


# ---------------------------------------------------------------------------
# Jobs of (spark, base_dir)
# ---------------------------------------------------------------------------


def linear_forecaster_baseline_job(spark: SparkSession, base_dir: str) -> DataFrame:
    # The series is stored, not its windows, which would hold every reading 50 times.
    windows = forecast_windows(staged_standardized_series(read_table(spark, base_dir, "ride_counts")))
    return linear_forecasts(windows, fit_linear_forecaster(windows))


def als_baseline_recommender_job(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_root(spark)
    split = split_ratings(clean_ratings_from(spark, base_dir))
    model = fit_als(split.where(F.col("split") == "train"))
    validation = split.where(F.col("split") == "validation").select("user_id", "movie_id", "rating")
    return als_predictions(validation, model)
