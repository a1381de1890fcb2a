import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from orchard.plans import stored_runs


def series(spark, zones):
    """Made-up clean readings: for each zone a list of values, half an hour apart."""
    start = dt.datetime(2024, 1, 1)
    rows = [(z, start + dt.timedelta(minutes=30 * i), v, i) for z, values in zones.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "zone string, ts timestamp_ntz, value long, pos long")


def test_zone_text_survives_storage(spark, scratch_dir):
    names = ["", " ", "a", "A", "a ", "a/b=c%20", "é", "null", "7", "07"]
    stored_runs.run_and_store(series(spark, {z: [i, i + 1, i] for i, z in enumerate(names)}), f"{scratch_dir}/run")
    rows = stored_runs.flags_with_scaler(spark, f"{scratch_dir}/run").collect()
    assert sorted(r.zone for r in rows) == sorted(names * 3)
    assert len({(r.zone, r.bucket, r.value_mean) for r in rows}) == len(names)
    with pytest.raises(AnalysisException):  # a stored run is never overwritten
        stored_runs.run_and_store(series(spark, {"a": [1]}), f"{scratch_dir}/run")


def test_later_values_change_no_threshold(spark, scratch_dir):
    values = [(i * 37) % 101 for i in range(400)]
    stored_runs.run_and_store(series(spark, {"a": values, "flat": [5] * 400}), f"{scratch_dir}/run")
    later = series(spark, {"a": values + [50, 10_000, 50], "flat": [5] * 401 + [9], "new": [1] * 60})
    first_new = F.when(F.col("zone") == "new", 0).otherwise(400)
    rows = {(r.zone, r.pos): r for r in stored_runs.score_later(later, first_new, f"{scratch_dir}/run").collect()}
    assert len(rows) == 3 + 2 + 60
    assert [rows["a", p].flag for p in (400, 401, 402)] == [0, 1, 0]
    assert rows["flat", 401].error == 0 and rows["flat", 401].flag == 1  # all errors equal the threshold
    assert rows["new", 59].forecast is None and rows["new", 59].threshold is None and rows["new", 59].flag == 0
    same = stored_runs.score_later(later.withColumn("value", F.when(F.col("pos") >= 400, 7).otherwise(F.col("value"))), first_new, f"{scratch_dir}/run")
    assert {(r.zone, r.threshold) for r in same.collect()} == {(z, r.threshold) for (z, _), r in rows.items()}
