"""Live short-term voltage forecasts per node and preset, with rolling error.

Input: a stream of feature vectors (node, preset, event time, position,
features, current target, current baseline) in position order.  Per step,
for each (node, preset): the moving-average baseline and the online
regression each forecast the target one horizon ahead; forecasts issued a
horizon ago mature against the current target and enter a rolling mean
squared error over the last ``n + 1`` matured forecasts
(``n = floor(3 * horizon / frequency)``); then the regression learns from the
features of one horizon ago and the current target (predict first, then
learn).  Regression weights start from the latest valid saved snapshot of
the node and preset, else zeros.  A snapshot also holds the covariance and
what still waits to mature, so a run that resumes from it goes on exactly
where the other stopped.

The recursion is sequential per (node, preset), so it runs in
``applyInPandasWithState``: state holds the weights, ``P``, the forecasts and
features still waiting to mature, and the recent squared errors -- bounded by
the horizon, never the history.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wattline.operators.rls import rls_step
from wattline.operators.tables import newest_wins, upsert
from wattline.plans.features import FEATURE_SPECS, all_feature_vectors
from wattline.plans.phasor import latest_weights, parsed
from wattline.session import table_path
from wattline.sources.phasor import parse_messages
from wattline.sources.tables import namespace_of, read_table
from wattline.streaming.common import landing_stream

FORECAST_COLUMNS = ["node_id", "preset", "method", "issued_ts", "target_ts", "value", "actual",
                    "mse", "rmse"]
OUTPUT_SCHEMA = ("kind string, node_id string, preset string, method string, issued_ts timestamp, "
                 "target_ts timestamp, value double, actual double, mse double, rmse double, "
                 "saved_at timestamp, rows_seen long, weights array<double>, covariance array<double>, "
                 "waiting string")
MODEL_COLUMNS = ["node_id", "preset", "saved_at", "rows_seen", "weights", "covariance"]
STATE_SCHEMA = "blob string"

# Steps between issue and maturity, and the error window, per preset.
STEPS = {s.name: s.horizon // s.frequency for s in FEATURE_SPECS}
AHEAD_MS = {s.name: s.unit * 20 * s.horizon for s in FEATURE_SPECS}
ERROR_ROWS = {s.name: (3 * s.horizon) // s.frequency + 1 for s in FEATURE_SPECS}


def _load(state: GroupState, first, d: int) -> dict:
    """The group's state: its own, else what a saved snapshot (columns ``init_*``) holds."""
    if state.exists:
        return json.loads(state.get[0])
    saved = first.init_weights is not None and len(first.init_weights) == d
    w = np.asarray(first.init_weights, dtype=float) if saved else np.zeros(d)
    p = (np.asarray(first.init_covariance, dtype=float) if saved and first.init_covariance is not None else np.eye(d))
    waiting = json.loads(first.init_waiting) if saved and first.init_waiting else {"pending": [], "err": {"ma": [], "lr": []},
                                                                                   "saved_at": None}
    seen = 0 if not saved or pd.isna(first.init_rows_seen) else int(first.init_rows_seen)
    return {"w": w.tolist(), "p": p.ravel().tolist(), "rows_seen": seen, **waiting}


def forecast_step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    node, preset = key
    batch = pd.concat(list(pdfs)).sort_values("pos")
    d = len(batch["features"].iloc[0])
    st = _load(state, next(batch.itertuples(index=False)), d)
    w, p = np.asarray(st["w"]), np.asarray(st["p"]).reshape(d, d)
    steps, keep = STEPS[preset], ERROR_ROWS[preset]
    ahead = pd.Timedelta(milliseconds=AHEAD_MS[preset])
    out = []
    for row in batch.itertuples(index=False):
        x = np.nan_to_num(np.asarray(row.features, dtype=float))
        y = float(row.target)
        issued = pd.Timestamp(row.event_ts)
        pred_lr = float(x @ w)
        pending = st["pending"]
        pending.append({"x": x.tolist(), "ma": float(row.baseline), "lr": pred_lr})
        matured = pending.pop(0) if len(pending) > steps else None
        for method in ("ma", "lr"):
            mse = None
            if matured is not None:
                errs = st["err"][method]
                errs.append((matured[method] - y) ** 2)
                del errs[:-keep]
                mse = float(np.mean(errs))
            value = float(row.baseline) if method == "ma" else pred_lr
            out.append(("forecast", node, preset, method, issued, issued + ahead, value, y, mse,
                        None if mse is None else float(np.sqrt(mse)), *[None] * 5))
        if matured is not None:
            _, w, p = rls_step(w, p, np.asarray(matured["x"]), y)
            st["rows_seen"] += 1
            st["saved_at"] = issued.isoformat()
    st["w"], st["p"] = w.tolist(), p.ravel().tolist()
    state.update((json.dumps(st),))
    # One snapshot per group and batch: the resume point of the online model.
    learned = None if st["saved_at"] is None else pd.Timestamp(st["saved_at"])
    waiting = json.dumps({k: st[k] for k in ("pending", "err", "saved_at")})
    out.append(("snapshot", node, preset, "lr", issued, None, None, None, None, None,
                learned, st["rows_seen"], st["w"], st["p"], waiting))
    yield pd.DataFrame(out, columns=["kind", *FORECAST_COLUMNS, "saved_at", "rows_seen", "weights", "covariance", "waiting"])


def forecast_stream(features: DataFrame, weights: DataFrame) -> DataFrame:
    """Attach what each model resumes from (one row per node and preset: weights,
    and covariance and waiting samples where they were saved) and run the
    per-(node, preset) forecaster."""
    types = {"weights": "array<double>", "covariance": "array<double>", "rows_seen": "long", "waiting": "string"}
    given = [(F.col(c) if c in weights.columns else F.lit(None)).cast(t).alias(f"init_{c}") for c, t in types.items()]
    rows = features.join(weights.where("valid").select("node_id", "preset", *given), ["node_id", "preset"], "left")
    return rows.groupBy("node_id", "preset").applyInPandasWithState(
        forecast_step, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def replay_in_order(df: DataFrame, order_ts: str, folder: str, chunk_hours: int = 6,
                    keys: tuple[str, ...] = ("node_id", "preset")) -> int:
    """Land a computed history as time-ordered chunks for the streaming form.

    Chunks are written one after another (oldest first), so a file stream
    reading the folder oldest-first replays the history in time order and
    the stateful operators keep only their bounded state between chunks.
    Within a chunk each key's rows go to exactly one file, so the order in
    which a chunk's files are read cannot reorder a key's rows.
    Returns the number of chunks written.
    """
    chunk = F.floor(F.unix_seconds(order_ts) / (chunk_hours * 3600)).cast("long")
    staged = df.withColumn("_chunk", chunk).checkpoint(eager=True)
    chunks = [r[0] for r in staged.select("_chunk").distinct().orderBy("_chunk").collect()]
    for c in chunks:
        (staged.where(F.col("_chunk") == c).drop("_chunk").repartition(*keys)
         .write.mode("append").parquet(folder))
    return len(chunks)


def run_forecaster(spark, base: str, path: str | None = None) -> DataFrame:
    """Forecasts and snapshots of every node and preset over the whole feed, run through
    the streaming forecaster in time order, resumed from the saved weights."""
    run = table_path(spark, f"phasor_forecast_runs/{uuid.uuid4().hex[:12]}", path, namespace_of(base))
    vectors = all_feature_vectors(parsed(spark, base), parse_messages(read_table(spark, base, "phasor_relay")))
    if replay_in_order(vectors, "event_ts", f"{run}/landing") == 0:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    stream = landing_stream(spark, f"{run}/landing", vectors.schema)
    weights = latest_weights(read_table(spark, base, "model_weights"))
    query = (forecast_stream(stream, weights).writeStream.format("parquet")
             .partitionBy("kind")
             .option("path", f"{run}/forecasts").option("checkpointLocation", f"{run}/checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{run}/forecasts")


def phasor_stream_forecast(spark, base: str, path: str | None = None) -> DataFrame:
    """Live forecasts of every node at four horizons, with their rolling error."""
    return run_forecaster(spark, base, path).where(F.col("kind") == "forecast").select(*FORECAST_COLUMNS)


def model_snapshots(outputs: DataFrame) -> DataFrame:
    """The latest state of every online model in the forecaster's output, in the
    layout it resumes from; ``saved_at`` is null while a model has learned nothing."""
    latest = outputs.where(F.col("kind") == "snapshot").groupBy("node_id", "preset").agg(
        F.max_by(F.struct(*MODEL_COLUMNS[2:], "waiting"), "issued_ts").alias("_s"))
    return latest.select("node_id", "preset", "_s.*").withColumn("valid", F.lit(True))


def forecast_model_state(spark, base: str, path: str | None = None) -> DataFrame:
    """Weights and covariance of every live regression after the whole feed.

    The snapshots are added to the stored weights table, from which a later run resumes.
    """
    learned = model_snapshots(run_forecaster(spark, base)).where("saved_at is not null")
    rows = learned.withColumn("day", F.to_date("saved_at"))
    return upsert(spark, rows, table_path(spark, "model_states", path, namespace_of(base)), "day",
                  newest_wins(["node_id", "preset", "saved_at"])).select(*MODEL_COLUMNS)
