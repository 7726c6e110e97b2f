"""Operator checks on small rows built here, from worked examples.

All node, sensor and place names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wattline.functions.geo import gk_to_wgs84
from wattline.functions.time import gps_time
from wattline.operators.ordered import bucketed_rolling, number_rows, trailing_extreme, value_at_offset
from wattline.operators.readings import merge_partial_readings
from wattline.operators.rls import predict_then_learn, rls_step
from wattline.operators.rolling import rolling_columns, rolling_mse
from wattline.operators.sites import clean_sites
from wattline.operators.tables import first_wins, newest_wins, upsert
from wattline.plans.baseline import seasonal_average, seasonal_naive
from wattline.plans.phasor import decimate, ema

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 5, tzinfo=UTC)


def hours(h: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=h)


def test_merge_takes_earliest_non_zero(spark):
    rows = [(1, "n1", 100, 9.0, 0.0), (2, "n1", 100, 5.0, 0.0), (3, "n1", 100, 7.0, 230.0),
            (4, "n1", 100, 0.0, 231.0), (4, "n1", 100, 0.0, 231.0),  # exact repeat
            (5, "n2", 100, None, 0.0), (6, "n2", 100, 3.0, None), (7, "n3", 100, None, None)]
    df = spark.createDataFrame(rows, "seq long, node_id string, stamp long, pc double, v1 double")
    got = {r.node_id: r for r in merge_partial_readings(df).collect()}
    assert (got["n1"].pc, got["n1"].v1, got["n1"].n_parts, got["n1"].first_seq) == (9.0, 230.0, 4, 1)
    assert (got["n2"].pc, got["n2"].v1) == (3.0, 0.0)
    assert got["n3"].pc is None and got["n3"].v1 is None


def _series(spark, pts, key="s1"):
    return spark.createDataFrame([(key, hours(h), float(v)) for h, v in pts],
                                 "sensor_id string, ts timestamp, value double")


def _samples(spark):
    return spark.createDataFrame(
        [("a", T0 + dt.timedelta(seconds=s), v) for s, v in [(0, 1.0), (1, 3.0), (2, 5.0), (4, 9.0)]],
        "k string, ts timestamp, x double")


@pytest.mark.parametrize("bucketed", [False, True])
def test_trailing_windows(spark, bucketed):
    specs = [(n, n, "x", 2) for n in ("mean", "var", "min", "max")]
    df = _samples(spark)
    out = (bucketed_rolling(df, "k", "ts", specs, bucket_s=3) if bucketed
           else rolling_columns(df, "k", specs))
    rows = out.orderBy("ts").collect()
    assert [r["mean"] for r in rows] == pytest.approx([1, 2, 3, 7], rel=1e-12)
    assert [r["var"] for r in rows] == pytest.approx([0, 2, 4, 8], rel=1e-12)
    assert [r["min"] for r in rows] == [1, 1, 1, 5]
    assert [r["max"] for r in rows] == [1, 3, 5, 9]


def test_ema_matches_worked_example_and_recursion(spark):
    rows = ema(_samples(spark), "k", "ts", "x", 1.0).orderBy("ts").collect()
    assert [round(r.ema, 6) for r in rows] == [1, 1, 2.264241, 4.629755]
    rng = np.random.default_rng(3)
    t = np.cumsum(rng.uniform(0.01, 3.0, 400))
    x = rng.normal(230, 2, 400)
    df = spark.createDataFrame([("b", T0 + dt.timedelta(seconds=float(a)), float(v))
                                for a, v in zip(t, x)], "k string, ts timestamp, x double")
    got = ema(df, "k", "ts", "x", 2.0, warmup_s=5.0).orderBy("ts").toPandas()
    ts = got.ts.values.astype("datetime64[us]").astype("int64") / 1e6
    e = np.full(len(ts), np.nan)
    start = int(np.argmax(ts - ts[0] >= 5.0))
    e[start] = got.x.values[: start + 1].mean()
    for n in range(start + 1, len(ts)):
        m = math.exp(-(ts[n] - ts[n - 1]) / 2.0)
        e[n] = m * e[n - 1] + (1 - m) * got.x.values[n - 1]
    assert got.ema.isna().sum() == start
    assert np.allclose(got.ema.values[start:].astype(float), e[start:], rtol=1e-8)


def test_lag_and_difference_in_samples(spark):
    df = _samples(spark)
    numbered = number_rows(df, "k", ["ts"], F.lit(0), "p")
    out = value_at_offset(numbered, "k", "p", ["x"], 1, "_1").orderBy("ts").collect()
    assert [None if r.x_1 is None else r.x_1 - r.x for r in out] == [None, -2, -2, -4]


def test_number_rows_across_buckets(spark):
    df = spark.range(0, 500).select((F.col("id") % 3).cast("string").alias("k"),
                                    (F.col("id") * 7 % 500).alias("o"))
    got = number_rows(df, "k", ["o"], F.floor(F.col("o") / 37))
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy("o")) - 1)
    assert got.select("k", "o", "pos").exceptAll(want).count() == 0


def test_decimation_keeps_every_nth_message(spark):
    df = spark.range(120).select(F.col("id").alias("msg_id"), F.lit("n").alias("node_id"))
    assert [r.pos for r in decimate(df, 50).orderBy("pos").collect()] == [0, 50, 100]


def test_rolling_mse_over_current_and_previous_rows(spark):
    df = spark.createDataFrame([(i, float(e)) for i, e in enumerate([1, 2, 3, 4])], "i int, e double")
    w = Window.orderBy("i")
    got = [r.m for r in df.select(rolling_mse(F.col("e"), 2, w).alias("m")).collect()]
    assert np.allclose(got, [1, 2.5, 4.666667, 9.666667], atol=1e-6)


def _season_grid(spark, weeks_back, filled):
    """A grid where the slot ``j`` weeks before the target holds weeks_back[j-1]."""
    n = 168 * len(weeks_back)
    rows = []
    for k in range(n + 1):
        j, r = divmod(n - k, 168)
        v = float(weeks_back[j - 1]) if r == 0 and j >= 1 else 1.0
        f = 0 if (r == 0 and j in filled) else 1
        rows.append(("s", k, v if k < n else None, f if k < n else None))
    return spark.createDataFrame(rows, "sensor_id string, k long, value double, flag int")


def test_seasonal_naive_and_mean(spark):
    grid = _season_grid(spark, [10, 20, 30, 40, 50, 60], filled={3})
    last = grid.agg(F.max("k")).first()[0]

    def pick(df):
        return df.where(F.col("k") == last).first().forecast

    assert pick(seasonal_naive(grid)) == 10
    assert pick(seasonal_average(grid, 5)) == 30
    assert pick(seasonal_average(grid, 5, skip_filled=True)) == 36


def test_recursive_least_squares():
    x = np.array([[1.0], [2.0], [3.0]])
    y = np.array([2.0, 4.0, 6.0])
    preds, w = predict_then_learn(x, y)
    assert np.allclose(preds, [0, 2, 5])
    wt, p, steps = np.zeros(1), np.eye(1), []
    for xi, yi in zip(x, y):
        pred, wt, p = rls_step(wt, p, xi, yi)
        steps.append(wt[0])
    assert np.allclose(steps, [1, 1.666667, 1.866667], atol=1e-6)
    assert np.isclose(w[0], steps[-1])


def test_gps_time(spark):
    df = spark.createDataFrame([(1930, 3600, 25)], "w long, s long, r long")
    got = df.select(gps_time(F.col("w"), F.col("s"), F.col("r")).alias("t")).first().t
    assert got.replace(tzinfo=None) == dt.datetime(2017, 1, 1, 1, 0, 0, 500000)


def test_site_ids_and_reprojection(spark):
    raw = spark.createDataFrame(
        [("2340", "396849,7636", "90849,09447", " Elm  "), ("0", "1,0", "1,0", "x"),
         ("long_name_12", "396524,0818", "90965,75739", ""), ("77", "", "1,0", "y")],
        "node_id string, xpos string, ypos string, street string")
    got = {r.node_id: r for r in clean_sites(raw).collect()}
    assert set(got) == {"000002340", "long_name_12"}
    assert got["000002340"].street == "Elm" and got["long_name_12"].street is None
    pts = spark.createDataFrame(
        [(396849.7636, 90849.09447, 45.95406, 13.66457), (396524.0818, 90965.75739, 45.95506, 13.66034),
         (396559.3943, 90960.57077, 45.95502, 13.66080), (396991.8696, 91106.44348, 45.95639, 13.66635)],
        "e double, n double, la double, lo double")
    for r in gk_to_wgs84(pts, "e", "n").collect():
        assert abs(r.lat - r.la) < 2e-5 and abs(r.lng - r.lo) < 2e-5


def test_upserts_are_idempotent(spark, tmp_path_factory):
    schema = "k string, v double, day date"
    old = spark.createDataFrame([("a", 1.0, dt.date(2026, 1, 1)), ("b", 5.0, dt.date(2026, 1, 2))],
                                schema)
    new = spark.createDataFrame([("a", 2.0, dt.date(2026, 1, 1))], schema)
    base = str(tmp_path_factory.mktemp("upsert"))
    for name, resolve, want in (("last", newest_wins(["k"]), 2.0), ("first", first_wins(["k"]), 1.0)):
        path = f"{base}/{name}"
        upsert(spark, old, path, "day", resolve)
        for _ in range(2):
            upsert(spark, new, path, "day", resolve)
        got = {r.k: r.v for r in spark.read.parquet(path).collect()}
        assert got == {"a": want, "b": 5.0}


def test_fetch_retries_and_reads_payloads(spark):
    from wattline.sources.remote import fetch_intervals, read_payloads

    # A made-up service: node "n-bad" always errors, "n-flaky" succeeds on the third call.
    calls = {}

    def fetch(node, start, end):
        calls[node] = calls.get(node, 0) + 1
        if node == "n-bad":
            return 500, "<html>down</html>"
        if node == "n-flaky" and calls[node] < 3:
            return 200, '{"error": "busy"}'
        return 200, '{"query_result": [{"node_id": "%s", "stamp": 60, "pc": 1.5}]}' % node

    reqs = spark.createDataFrame([(n, T0, hours(48)) for n in ("n-ok", "n-bad", "n-flaky")],
                                 "node_id string, start timestamp, end timestamp")
    got = {r.node_id: r for r in fetch_intervals(reqs, fetch, tries=4, partitions=1).collect()}
    assert (got["n-ok"].ok, got["n-ok"].attempts) == (True, 1)
    assert (got["n-bad"].ok, got["n-bad"].attempts, got["n-bad"].status) == (False, 4, 500)
    assert (got["n-flaky"].ok, got["n-flaky"].attempts) == (True, 3)
    fetched = fetch_intervals(reqs, fetch, tries=4, partitions=1)
    rows = read_payloads(fetched.withColumn("reply_id", F.unix_seconds("start")), ["pc"]).collect()
    assert sorted(r.node_id for r in rows) == ["n-flaky", "n-ok"]


def test_upsert_after_an_empty_first_batch(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("upsert") / "table")
    schema = "k string, v double, day date"
    day = dt.date(2026, 4, 1)
    assert upsert(spark, spark.createDataFrame([], schema), path, "day", newest_wins(["k"])).count() == 0
    upsert(spark, spark.createDataFrame([("a", 1.0, day)], schema), path, "day", newest_wins(["k"]))
    upsert(spark, spark.createDataFrame([], schema), path, "day", newest_wins(["k"]))
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("a", 1.0, day)]


def test_envelopes_keep_every_measurement(spark, sf001):
    import json

    from wattline.plans import meter
    from wattline.plans.inputs import meter_rows

    packets = meter.pack_envelopes(spark, sf001).collect()
    assert all(p.n_records <= 25 for p in packets)
    seen = []
    for p in packets:
        env = json.loads(p.envelope)
        assert len(env) == 1 and env[0]["node"]["id"] == p.node_id
        ms = env[0]["node"]["measurements"]
        assert len(ms) == p.n_measurements
        assert [(m["timestamp"], m["sensorid"]) for m in ms] == sorted(
            (m["timestamp"], m["sensorid"]) for m in ms)
        seen += [(m["sensorid"], m["timestamp"]) for m in ms]
    assert len(seen) == len(set(seen)) == meter_rows(spark, sf001).count()


def test_packets_are_formed_before_readings_are_split(spark, sf001, capsys):
    from wattline.plans import meter
    from wattline.plans.inputs import registry
    from wattline.sources.tables import read_table

    rows = meter.packet_rows(read_table(spark, sf001, "meter_readings"), registry(spark, sf001),
                             read_table(spark, sf001, "channel_catalog"), 25)
    rows.groupBy("node_id", "packet_no").agg(F.first("unit")).explain("formatted")
    shuffles = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part.split("\n")[0]]
    assert shuffles and not any("unit#" in part for part in shuffles)


def test_context_files(spark, tmp_path_factory):
    from wattline.sources.files import (read_calendar_csv, read_holiday_list, read_site_export,
                                        read_site_registry_json, write_dataset)

    base = tmp_path_factory.mktemp("files")
    # Made-up site rows, holidays and registry entries.
    (base / "sites.csv").write_text("NodeId;LNodeId;XDbId;XPos;YPos\n2340;L1;X1;396849,7636;90849,09447\n")
    (base / "holidays.txt").write_text("2015-02-08\n\n2015-12-25\n")
    (base / "nodes.json").write_text('[{"id": "000002340", "lng": 45.95406, "lat": 13.66457}]')
    (base / "cal.csv").write_text("holiday;timestamp;weekEnd\n0;2015-02-07 00:00:00;1;\n")
    sites = read_site_export(spark, str(base / "sites.csv")).collect()
    assert sites[0].xpos == "396849,7636" and sites[0].street is None
    assert [r.day for r in read_holiday_list(spark, str(base / "holidays.txt")).collect()] == [
        dt.date(2015, 2, 8), dt.date(2015, 12, 25)]
    reg = read_site_registry_json(spark, str(base / "nodes.json")).first()
    assert (reg.lat, reg.lng) == (45.95406, 13.66457)
    cal = read_calendar_csv(spark, str(base / "cal.csv")).first()
    assert (cal.holiday, cal.weekEnd) == (0, 1)
    rows = spark.createDataFrame(
        [(s, hours(h), float(h), hours(h).date()) for s in ("a", "b") for h in range(0, 72, 12)],
        "sensor_id string, ts timestamp, value double, day date")
    write_dataset(rows.repartition(1), str(base / "m"), "parquet")
    assert spark.read.parquet(str(base / "m")).count() == 12


def test_trailing_extremes_equal_a_scan_of_each_window():
    rng = np.random.default_rng(1)
    for n in (0, 1, 50, 333):
        us = np.sort(rng.integers(0, 200, n))
        values = [None if x < 0.3 else math.inf if x > 0.95 else round(float(x), 2) for x in rng.random(n)]
        for size, best in ((0, min), (3, max), (40, min), (500, max)):
            windows = [[v for v, u in zip(values, us) if t - size <= u <= t and v is not None] for t in us]
            got = trailing_extreme(us, pa.array(values, pa.float64()), size, best is max).to_pylist()
            assert got == [best(w, default=None) for w in windows]
