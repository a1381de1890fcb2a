import math

import pytest
from pyspark.sql import functions as F

from orchard.plans import profile, ratings
from orchard.session import fresh_path


def _events(spark, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long")


def test_upsert_rules(spark):
    movies = spark.createDataFrame([(1,), (2,)], "movie_id long")
    rows = [
        (1, 1, 3, 100),
        (1, 1, 4, 200),  # later re-rating wins
        (1, 1, 2, 200),  # same time: larger rating wins, so 4 stays
        (1, 2, 5, 50),
        (1, 2, 6, 500),  # out of range: ignored
        (1, 2, None, 600),
        (1, 2, 1, None),  # no time
        (1, 3, 5, 10),  # unknown movie
        (2, 1, 1, 10),
        (2, 1, 1, 10),  # exact repeat
    ]
    clean = {(r.user_id, r.movie_id): (r.rating, r.rated_at) for r in ratings.clean_ratings(_events(spark, rows), movies).collect()}
    assert clean == {(1, 1): (4, 200), (1, 2): (5, 50), (2, 1): (1, 10)}
    q = sorted(((r.rating, r.reason) for r in ratings.quarantine_ratings(_events(spark, rows), movies).collect()), key=str)
    assert q == sorted([(6, "bad_rating"), (None, "bad_rating"), (1, "no_time"), (5, "unknown_movie")], key=str)


def test_merge_is_idempotent(spark, sf01):
    events = spark.read.parquet(f"{sf01}/movie_ratings.parquet")
    movies = spark.read.parquet(f"{sf01}/movies.parquet")
    first = F.col("rated_at").isNull() | (F.col("rated_at") < F.lit(ratings.SECOND_BATCH_FROM))
    table = ratings.ratings_table(fresh_path(spark, "ratings-test"))
    table.merge(ratings.clean_ratings(events.where(first), movies))
    later = ratings.clean_ratings(events.where(~first), movies)
    table.merge(later)
    once = sorted(table.read(spark).collect())
    table.merge(later)
    twice = sorted(table.read(spark).collect())
    whole = sorted(ratings.clean_ratings(events, movies).collect())
    assert once == twice == whole
    copy = table.copy_to(spark, fresh_path(spark, "ratings-copy"))
    assert sorted(spark.read.parquet(copy.path).collect()) == whole


def test_stopped_merge_loses_nothing(spark):
    table = ratings.ratings_table(fresh_path(spark, "ratings-stopped"))
    table.merge(_events(spark, [(user, 1, 3, 100) for user in range(50)]))
    batch = _events(spark, [(user, 1, 5, 200) for user in range(25, 75)])
    stop = F.when(F.col("user_id") == 74, F.raise_error(F.lit("stopped"))).otherwise(F.col("rating")).cast("int")
    with pytest.raises(Exception, match="stopped"):
        table.merge(batch.repartition(8).withColumn("rating", stop))
    assert {r.user_id for r in table.read(spark).collect()} >= set(range(50))
    table.merge(batch.where("user_id < 40"))  # a commit that moved only some of its files
    assert {r.user_id for r in table.read(spark).collect()} >= set(range(50))
    table.merge(batch)
    assert {r.user_id: r.rating for r in table.read(spark).collect()} == {user: 3 if user < 25 else 5 for user in range(75)}


def test_split_does_not_depend_on_partitioning(spark, sf01):
    clean = ratings.clean_ratings_from(spark, sf01)
    a = ratings.split_ratings(clean).select("user_id", "movie_id", "split")
    b = ratings.split_ratings(clean.repartition(7).orderBy(F.rand(3))).select("user_id", "movie_id", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.where("split = 'train'").count() / a.count()
    assert 0.77 < share < 0.83


def test_rating_baselines_small(spark):
    clean = _events(spark, [(1, 1, 1, 0), (1, 2, 2, 0), (1, 3, 5, 0), (1, 4, 5, 0)])
    r = ratings.rating_baselines(clean).first()
    assert r.n == 4 and r.mean_rating == 3.25 and r.median_rating == 2
    assert r.mae_median == pytest.approx((1 + 0 + 3 + 3) / 4)
    assert r.rmse_mean == pytest.approx(math.sqrt(((1 - 3.25) ** 2 + (2 - 3.25) ** 2 + 2 * (5 - 3.25) ** 2) / 4))


def test_profile_reads_no_pixels(spark, odd, capsys):
    profile.table_profile_job(spark, odd).explain("formatted")
    read = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")]
    assert any("image:struct<height:int>" in line for line in read)
    assert not any("data:binary" in line for line in read)
