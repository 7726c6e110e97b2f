"""Feature vectors of the live phasor stream, maintained incrementally.

A stateful counter numbers each node's valid messages and, per decimation
unit, its voltage samples, in arrival (msg_id) order -- numbers never change
once given.  Each micro-batch stores its new samples and recomputes the
vectors it can affect: from the earliest sample whose trailing window the
new samples reach (late messages fall into older windows), plus the lagged
positions that read them.  The recomputation reads stored samples over a
bounded context (the widest window and the EMA's decay horizon before the
first affected sample), and upserts by (node, preset, position), so the table
after any split into micro-batches equals the batch job's vectors and a
replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wattline.operators.tables import newest_wins, read_if_exists, upsert
from wattline.plans.features import FEATURE_SPECS, FeatureSpec, max_lag, vectors_from_samples
from wattline.sources.phasor import parse_messages
from wattline.streaming.common import run_batches

# Older samples weigh less than exp(-40) in the EMA: that much history suffices.
EMA_HORIZON_S = 40 * 60
UNITS = sorted({s.unit for s in FEATURE_SPECS})
COUNTED_SCHEMA = ("msg_id long, node_id string, event_ts timestamp, psp_v double, f1 double, "
                  + ", ".join(f"p{u} long" for u in UNITS))


def _number(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = list(state.get) if state.exists else [0] * (1 + len(UNITS))
    batch = pd.concat(list(pdfs)).sort_values("msg_id").reset_index(drop=True)
    pos = seen[0] + pd.RangeIndex(len(batch)).to_numpy()
    for i, u in enumerate(UNITS, start=1):
        sample = (pos % u == 0) & batch["psp_v"].notna().to_numpy()
        numbers = seen[i] + sample.cumsum() - 1
        batch[f"p{u}"] = pd.array([int(n) if s else None for n, s in zip(numbers, sample)],
                                  dtype="Int64")
        seen[i] += int(sample.sum())
    seen[0] += len(batch)
    state.update(tuple(int(v) for v in seen))
    yield batch[["msg_id", "node_id", "event_ts", "psp_v", "f1", *[f"p{u}" for u in UNITS]]]


def numbered_samples(messages: DataFrame) -> DataFrame:
    rows = parse_messages(messages).select("msg_id", "node_id", "event_ts", "psp_v", "f1")
    return rows.groupBy("node_id").applyInPandasWithState(
        _number, COUNTED_SCHEMA, ", ".join(["n long"] + [f"n{u} long" for u in UNITS]),
        "append", GroupStateTimeout.NoTimeout)


def _refresh(spark: SparkSession, new: DataFrame, samples_table: str, table: str,
             spec: FeatureSpec) -> None:
    stored = spark.read.parquet(samples_table).where(F.col("preset") == spec.name)
    widest = max(size for _, _, size in spec.windows.values())
    first_new = new.groupBy("node_id").agg(F.min("event_ts").alias("t_new"))
    # Earliest position whose window a new sample enters.
    p0 = (stored.join(F.broadcast(first_new), "node_id")
          .where(F.col("event_ts") >= F.col("t_new"))
          .groupBy("node_id").agg(F.min("p").alias("p0")))
    lag = max_lag(spec)
    t_ctx = (stored.join(F.broadcast(p0), "node_id").where(F.col("p") >= F.col("p0") - lag)
             .groupBy("node_id", "p0").agg(F.min("event_ts").alias("t_lo")))
    horizon = max(widest, EMA_HORIZON_S)
    context = (stored.join(F.broadcast(t_ctx), "node_id")
               .where(F.col("event_ts") >= F.col("t_lo") - F.expr(f"INTERVAL {horizon} SECONDS")))
    vectors = vectors_from_samples(
        context.select("node_id", "msg_id", "event_ts", "psp_v", "f1", "p"), spec)
    fresh = (vectors.join(F.broadcast(t_ctx.select("node_id", "p0")), "node_id")
             .where(F.col("p") >= F.col("p0")).drop("p0"))
    out = fresh.withColumnRenamed("p", "pos").withColumn("part", F.lit(spec.name))
    upsert(spark, out, table, "part", newest_wins(["node_id", "preset", "pos"]))


def feature_stream(spark: SparkSession, messages: DataFrame, table: str, checkpoint: str,
                   specs=FEATURE_SPECS) -> DataFrame:
    """Run the incremental feature stream; returns the stored vectors."""
    samples_table = table.rstrip("/") + "_samples"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint(eager=True)
        for spec in specs:
            new = (batch.where(F.col(f"p{spec.unit}").isNotNull())
                   .select("node_id", "msg_id", "event_ts", "psp_v", "f1",
                           F.col(f"p{spec.unit}").alias("p"), F.lit(spec.name).alias("preset")))
            upsert(spark, new, samples_table, "preset", newest_wins(["preset", "msg_id"]))
            _refresh(spark, new, samples_table, table, spec)

    run_batches(numbered_samples(messages), handle, checkpoint)
    stored = read_if_exists(spark, table)
    if stored is None:
        return spark.createDataFrame([], "node_id string, preset string, event_ts timestamp, "
                                         "pos long, features array<double>")
    return stored.select("node_id", "preset", "event_ts", "pos", "features")
