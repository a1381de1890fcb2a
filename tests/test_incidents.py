import datetime as dt

import pytest

from orchard.plans.expected_sql import expected_sql
from orchard.plans.incidents import anomaly_incidents_job, incidents

from .helpers import assert_matches, duckdb_frame


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_expected_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches(anomaly_incidents_job(spark, base), duckdb_frame(base, expected_sql("anomaly_incidents")), key=["zone", "start_ts"])


@pytest.mark.parametrize("block_rows", [1, 3, 4, 1000])
def test_runs_cross_block_edges(spark, block_rows):
    """Made-up flags: runs that end at, start at and span the edges of blocks."""
    start = dt.datetime(2024, 1, 1)
    text = {"a": "0111011110001", "b": "1111111111111", "c": "0000000000000", "d": "1010110011101"}
    errors = [3.0, 1.0, 2.0, 5.0, 5.0, 4.0]
    rows = [(z, start + dt.timedelta(hours=i), i, errors[i % 6], int(f)) for z, flags in text.items() for i, f in enumerate(flags)]
    want = []
    for z, flags in text.items():
        at = 0
        while at < len(flags):
            end = at
            while end < len(flags) and flags[end] == "1":
                end += 1
            if end > at:
                run = [r for r in rows if r[0] == z and at <= r[2] < end]
                peak = min(run, key=lambda r: (-r[3], r[1]))
                want.append((z, run[0][1], run[-1][1], end - at, peak[3], peak[1]))
            at = end + 1
    flags = spark.createDataFrame(rows, "zone string, ts timestamp_ntz, pos long, error double, flag int")
    assert sorted(map(tuple, incidents(flags, block_rows).collect())) == want
