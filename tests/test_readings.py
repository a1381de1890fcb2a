import datetime as dt

import pytest
from pyspark.sql import functions as F

from orchard.functions.timeparse import awake_flag, parse_reading_time
from orchard.plans import readings as R


def test_parse_reading_time(spark):
    texts = [
        "2024-01-02 03:04:05",
        "2024-01-02T03:04:05",
        "  2024-01-02 03:04:05 ",
        "2024-13-45 99:99:99",
        "2024-02-30 00:00:00",
        "2024-01-02 03:04:60",
        "N/A",
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_reading_time(F.col("t"))).collect()]
    want = [dt.datetime(2024, 1, 2, 3, 4, 5)] * 3 + [None] * 6
    assert got == want


def test_awake_flag_hour_zero_counts_as_awake(spark):
    df = spark.createDataFrame([(h,) for h in [0, 1, 5, 6, 23]], "h int")
    assert [r[0] for r in df.select(awake_flag(F.col("h"))).collect()] == [1, 0, 0, 1, 1]


def _raw(spark, rows):
    return spark.createDataFrame(
        rows, "zone string, timestamp string, value bigint, source_file string, ingested_at timestamp_ntz"
    )


def test_clean_applies_corrections_and_repeats(spark):
    t0 = dt.datetime(2024, 1, 1)
    later = dt.datetime(2024, 1, 5)
    rows = [
        ("Z1", "2024-01-01 00:00:00", 10, "f1", t0),
        ("Z1", "2024-01-01 00:00:00", 10, "f1", t0),
        ("Z1", "2024-01-01T00:00:00", 12, "corrections/f", later),
        ("Z1", " 2024-01-01 00:30:00 ", 5, "f1", t0),
        ("Z1", "2024-01-01 01:00:00", 7, "f1", t0),
        ("Z1", "2024-01-01 01:00:00", 9, "f2", t0),
        ("Z1", "N/A", 3, "f1", t0),
        ("Z1", "2024-01-01 01:30:00", None, "f1", t0),
        ("z1", "2024-01-01 00:00:00", 1, "f1", t0),
    ]
    clean = R.clean_readings(_raw(spark, rows)).orderBy("zone", "ts").collect()
    got = [(r.zone, r.ts.strftime("%H:%M"), r.value, r.pos) for r in clean]
    assert got == [("Z1", "00:00", 12, 0), ("Z1", "00:30", 5, 1), ("Z1", "01:00", 9, 2), ("z1", "00:00", 1, 0)]
    q = R.quarantine_readings(_raw(spark, rows)).collect()
    assert sorted(r.reason for r in q) == ["bad_timestamp", "null_value"]


def test_positions_span_many_buckets(spark):
    # A long series split into many small time buckets still gets gap-free positions.
    start = dt.datetime(2024, 1, 1)
    rows = [
        ("Z", (start + dt.timedelta(minutes=30 * i)).strftime("%Y-%m-%d %H:%M:%S"), i, "f", start)
        for i in range(500)
    ]
    clean = R.clean_readings(_raw(spark, rows), bucket_seconds=3600 * 7)
    got = [(r.value, r.pos) for r in clean.orderBy("ts").collect()]
    assert got == [(i, i) for i in range(500)]
