"""Averages at repeated times, runs published on one day, and files of partitioned tables."""

from __future__ import annotations

import datetime as dt
import glob
import math

from pyspark.sql import functions as F

from wattline.operators.tables import write_partitioned
from wattline.plans.phasor import ema


def test_average_at_repeated_times_equals_the_recursion(spark):
    start = dt.datetime(2026, 4, 15)
    times = [0, 1, 1, 2, 5, 5, 5, 9]
    values = {t: 230.0 + t * t for t in times}
    rows = [("n", i, start + dt.timedelta(seconds=t), values[t]) for i, t in enumerate(times)]
    series = spark.createDataFrame(rows, "node_id string, seq long, event_ts timestamp, x double")
    got = {r.seq: r.ema for r in ema(series, "node_id", "event_ts", "x", 4.0).collect()}
    level, expected = values[0], {0: values[0]}
    for i in range(1, len(times)):
        m = math.exp(-(times[i] - times[i - 1]) / 4.0)
        level = m * level + (1 - m) * values[times[i - 1]]
        expected[i] = level
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-9) for k in got)


def test_files_follow_the_size_of_a_partition(spark, tmp_path):
    rows = spark.range(0, 2000, numPartitions=16).withColumn("day", F.col("id") % 5)
    write_partitioned(rows, str(tmp_path / "t"), "day")
    assert len(glob.glob(str(tmp_path / "t" / "day=*" / "*.parquet"))) <= 10
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2000
