"""Streaming operators on rows built here: results must not depend on how
the input is split into micro-batches.  Node names are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd

from wattline.operators.rls import rls_step
from wattline.streaming.common import landing_stream
from wattline.streaming.forecast import (ERROR_ROWS, STEPS, forecast_model_state, forecast_stream, model_snapshots,
                                         replay_in_order)
from wattline.streaming.meter import ingest_stream
from wattline.streaming.replay import arrival_ranges

T0 = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)


def test_ranges_of_arrival_follow_rows_not_key_values(spark):
    keys = [i + 10**15 * (i // 50) for i in range(200)]       # wide gaps between four blocks of keys
    rows = spark.createDataFrame([(k,) for k in keys], "seq long")
    parts = [[r.seq for r in rows.where(within).orderBy("seq").collect()] for within in arrival_ranges(rows, "seq", 5)]
    assert [k for part in parts for k in part] == keys
    assert [len(part) for part in parts] == [40] * 5


def test_late_partial_records_update_readings_stored_whole(spark, tmp_path):
    schema = "seq long, node_id string, stamp long, pc double, v1 double"
    registry = spark.createDataFrame([("000000001", 46.0, 14.5)], "node_id string, lat double, lng double")
    catalog = spark.createDataFrame([("total", c, c, "u") for c in ("pc", "v1")],
                                    "layout string, channel string, phenomenon string, unit string")
    arrivals = [[(0, "000000001", 60, 0.0, 230.0), (1, "000000001", 120, 5.0, None)],
                [(2, "000000001", 60, 7.0, 231.0), (3, "000000001", 120, 6.0, 0.0)]]
    for rows in arrivals:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{tmp_path}/landing")
        got = ingest_stream(spark, landing_stream(spark, f"{tmp_path}/landing", spark.createDataFrame([], schema).schema, None),
                            registry, catalog, f"{tmp_path}/states", f"{tmp_path}/checkpoint")
    assert {(r.ts.minute, r.channel): r.value for r in got.collect()} == {
        (1, "pc"): 7.0, (1, "v1"): 230.0, (2, "pc"): 5.0, (2, "v1"): 0.0}
    assert spark.read.parquet(f"{tmp_path}/states").groupBy("batch").count().orderBy("batch").collect() == [(0, 2), (1, 2)]


def _vectors(spark, n=60, d=12, seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x = rng.normal(0, 1, d)
        rows.append(("node-a", "5s", T0 + dt.timedelta(seconds=600 * i), i * 50, x.tolist(),
                     float(230 + x[:3].sum() + rng.normal(0, 0.1)), float(230 + rng.normal())))
    return spark.createDataFrame(rows, "node_id string, preset string, event_ts timestamp, "
                                       "pos long, features array<double>, target double, "
                                       "baseline double"), rows


def _sequential_model(rows, init):
    """Sequential predict-then-learn over the steps, as the live model runs."""
    steps, keep = STEPS["5s"], ERROR_ROWS["5s"]
    w, p = np.asarray(init, float), np.eye(len(init))
    pending, errs, out = [], {"ma": [], "lr": []}, []
    for r in rows:
        x, y = np.asarray(r[4]), r[5]
        pred = float(x @ w)
        pending.append({"x": x, "ma": r[6], "lr": pred})
        matured = pending.pop(0) if len(pending) > steps else None
        for m in ("ma", "lr"):
            mse = None
            if matured is not None:
                errs[m].append((matured[m] - y) ** 2)
                errs[m] = errs[m][-keep:]
                mse = float(np.mean(errs[m]))
            out.append((r[2], m, r[6] if m == "ma" else pred, mse))
        if matured is not None:
            _, w, p = rls_step(w, p, matured["x"], y)
    return out


def _outputs(spark, vectors, weights, chunk_hours=24):
    run = tempfile.mkdtemp(prefix="fc-", dir=os.environ.get("TMPDIR", "/tmp"))
    replay_in_order(vectors, "event_ts", f"{run}/landing", chunk_hours)
    stream = landing_stream(spark, f"{run}/landing", vectors.schema)
    q = (forecast_stream(stream, weights).writeStream.format("parquet")
         .option("path", f"{run}/out").option("checkpointLocation", f"{run}/ckpt")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{run}/out")


def _run(spark, vectors, weights, chunk_hours):
    out = _outputs(spark, vectors, weights, chunk_hours)
    snaps = model_snapshots(out).toPandas()
    assert len(snaps) >= 1 and len(snaps.weights.iloc[0]) == 12
    return out.where("kind = 'forecast'").toPandas()


def test_forecaster_matches_sequential_model_under_any_split(spark):
    vectors, rows = _vectors(spark)
    init = [0.1] * 12
    weights = spark.createDataFrame([("node-a", "5s", init, True)],
                                    "node_id string, preset string, weights array<double>, "
                                    "valid boolean")
    want = pd.DataFrame(_sequential_model(rows, init), columns=["issued_ts", "method", "value", "mse"])
    want["issued_ts"] = pd.to_datetime(want["issued_ts"]).dt.tz_convert("UTC").dt.tz_localize(None)
    for chunk_hours in (1, 24):
        got = _run(spark, vectors, weights, chunk_hours)
        got["issued_ts"] = pd.to_datetime(got["issued_ts"]).astype("datetime64[us]")
        want["issued_ts"] = want["issued_ts"].astype("datetime64[us]")
        merged = want.merge(got, on=["issued_ts", "method"], suffixes=("_w", "_g"))
        assert len(merged) == len(want) == len(got)
        assert np.allclose(merged.value_w, merged.value_g, rtol=1e-9)
        both = merged.mse_w.notna()
        assert (both == merged.mse_g.notna()).all()
        assert np.allclose(merged.mse_w[both], merged.mse_g[both], rtol=1e-9)
        assert (got.target_ts - got.issued_ts == pd.Timedelta(seconds=5)).all()


def test_resumed_run_equals_an_unbroken_one(spark):
    vectors, rows = _vectors(spark)
    none = spark.createDataFrame([], "node_id string, preset string, weights array<double>, valid boolean")

    def results(out):
        frame = out.where("kind = 'forecast'").select("issued_ts", "method", "value", "mse").toPandas()
        return frame.sort_values(["issued_ts", "method"]).reset_index(drop=True)
    whole = _outputs(spark, vectors, none)
    state = model_snapshots(whole).first()
    assert state.rows_seen == len(rows) - STEPS["5s"]
    x = np.array([r[4] for r in rows[:state.rows_seen]])
    assert np.allclose(np.reshape(state.covariance, (12, 12)), np.linalg.inv(np.eye(12) + x.T @ x))
    for stop in (2, 31):          # before anything is learned, and in the middle
        first = _outputs(spark, vectors.where(f"pos < {stop * 50}"), none)
        second = _outputs(spark, vectors.where(f"pos >= {stop * 50}"), model_snapshots(first))
        pd.testing.assert_frame_equal(pd.concat([results(first), results(second)], ignore_index=True), results(whole))
        assert model_snapshots(second).first() == state


def test_model_states_are_saved(spark, sf001, tmp_path):
    states = forecast_model_state(spark, sf001, str(tmp_path / "states")).toPandas()
    assert set(states.preset) == set(STEPS) and not states.duplicated(["node_id", "preset"]).any()
    for r in states.itertuples():
        p = np.reshape(r.covariance, (len(r.weights),) * 2)
        assert r.rows_seen > 0 and np.array_equal(p, p.T) and np.isfinite(r.weights).all()
