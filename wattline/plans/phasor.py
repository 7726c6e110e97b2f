"""Batch jobs over the phasor message feed.

Every per-node ordering (message counts, predecessors, trailing windows) is
computed on ordered buckets of each node's series (see
``wattline.operators.ordered``), so a node that sends most of the traffic is
spread over many tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.operators.ordered import bucketed_rolling, number_rows, value_at_offset
from wattline.sources.phasor import PHASOR_CHANNELS, node_of_topic, parse_messages, with_payload
from wattline.sources.tables import read_table

# Messages per numbering bucket, in msg_id units; event-time buckets in seconds.
MSG_BUCKET = 1 << 20
TIME_BUCKET_S = 3600


@dataclass(frozen=True)
class Preset:
    """A forecast horizon: messages per sample, forecast every ``frequency``
    samples, ``horizon`` samples ahead, baseline window in seconds."""
    name: str
    unit: int
    frequency: int
    horizon: int
    window_s: int


# The four short-term presets (unit in 20 ms messages; frequency and horizon in units).
PRESETS = [Preset("5s", 1, 50, 250, 5), Preset("1min", 50, 10, 60, 60),
           Preset("5min", 50, 10, 300, 300), Preset("15min", 50, 10, 900, 900)]


def parsed(spark: SparkSession, base: str) -> DataFrame:
    return parse_messages(read_table(spark, base, "phasor_messages"))


def parse_phasor_messages(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows with node id, GPS event time and twelve channels."""
    return parsed(spark, base)


def archive_rows(rows: DataFrame) -> DataFrame:
    """One row per (node, event time): the message with the smallest msg_id."""
    best = F.min_by(F.struct(*PHASOR_CHANNELS), F.col("msg_id")).alias("_c")
    return rows.groupBy("node_id", "event_ts").agg(best).select("node_id", "event_ts", "_c.*")


def phasor_archive_rows(spark: SparkSession, base: str) -> DataFrame:
    return archive_rows(parsed(spark, base))


def samples(rows: DataFrame) -> DataFrame:
    """Voltage samples: non-null psp_v, one per (node, event time), first message wins."""
    keep = rows.where(F.col("psp_v").isNotNull())
    best = F.min_by(F.struct("psp_v", "f1"), F.col("msg_id")).alias("_c")
    return keep.groupBy("node_id", "event_ts").agg(best).select("node_id", "event_ts", "_c.*")


def phasor_minute_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per node and minute: rows, missing voltage, voltage mean/min/max and mean frequency."""
    arch = phasor_archive_rows(spark, base)
    return arch.groupBy("node_id", F.date_trunc("minute", "event_ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("psp_v").isNull()).alias("n_missing"),
        F.avg("psp_v").alias("mean_psp_v"), F.min("psp_v").alias("min_psp_v"),
        F.max("psp_v").alias("max_psp_v"), F.avg("f1").alias("mean_f1"))


def phasor_feed_quality(spark: SparkSession, base: str, late_s: float = 10.0) -> DataFrame:
    """Per node: messages, invalid payloads, redeliveries, late and lost reports."""
    msgs = with_payload(read_table(spark, base, "phasor_messages")).withColumn(
        "node_id", node_of_topic(F.col("topic")))
    valid = parse_messages(read_table(spark, base, "phasor_messages"))
    # First delivery of each (node, event time) and whether it came late.
    firsts = valid.groupBy("node_id", "event_ts").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("received_at", "msg_id").alias("received_at"))
    late = F.unix_micros("received_at") - F.unix_micros("event_ts") > int(late_s * 1e6)
    # Lost reports: gaps between consecutive distinct event times under 1 s.
    ordered = number_rows(firsts.select("node_id", "event_ts"), "node_id", ["event_ts"],
                          F.floor(F.unix_seconds("event_ts") / TIME_BUCKET_S))
    ordered = ordered.withColumn("_us", F.unix_micros("event_ts"))
    gaps = value_at_offset(ordered, "node_id", "pos", ["_us"], 1, "_prev")
    gap_us = F.col("_us") - F.col("_us_prev")
    lost = F.when(gap_us < 1_000_000, F.round(gap_us / 20_000) - 1).otherwise(0)
    lost_per_node = gaps.groupBy("node_id").agg(
        F.coalesce(F.sum(lost), F.lit(0)).cast("long").alias("n_lost"))
    per_event = firsts.groupBy("node_id").agg(
        (F.sum("copies") - F.count(F.lit(1))).alias("n_redelivered"),
        F.count_if(late).alias("n_late"))
    counts = msgs.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(~F.col("valid")).alias("n_invalid"))
    return (counts.join(per_event, "node_id", "left").join(lost_per_node, "node_id", "left")
            .select("node_id", "n_messages", "n_invalid",
                    F.coalesce("n_redelivered", F.lit(0)).cast("long").alias("n_redelivered"),
                    F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"),
                    F.coalesce("n_lost", F.lit(0)).cast("long").alias("n_lost")))


def decimate(rows: DataFrame, n: int) -> DataFrame:
    """Every n-th message per node in msg_id order (pos = its count), no averaging."""
    numbered = number_rows(rows, "node_id", ["msg_id"], F.floor(F.col("msg_id") / MSG_BUCKET))
    return numbered.where(F.col("pos") % n == 0)


def decimate_messages(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    return decimate(parsed(spark, base), n).select(
        "msg_id", "node_id", "pos", "event_ts", "psp_v", "f1")


def rolling_stats(spark: SparkSession, base: str, size_s: float = 5.0) -> DataFrame:
    """Trailing [t - size, t] count, mean, sample variance, min and max of voltage."""
    s = samples(parsed(spark, base)).select("node_id", "event_ts", "psp_v")
    specs = [("n", "count", "psp_v", size_s), ("mean", "mean", "psp_v", size_s),
             ("var", "var", "psp_v", size_s), ("min", "min", "psp_v", size_s),
             ("max", "max", "psp_v", size_s)]
    return bucketed_rolling(s, "node_id", "event_ts", specs, TIME_BUCKET_S)


def ema(series: DataFrame, key: str, ts: str, x: str, tau_s: float,
        warmup_s: float = 0.0, horizon: float = 40.0) -> DataFrame:
    """Previous-point EMA for uneven spacing, without a sequential scan.

    The recursion ``e[n] = m e[n-1] + (1 - m) x[n-1]``, ``m = exp(-dt/tau)``
    unrolls to a weighted sum of past values whose weights
    ``exp((t[j] - t[n])/tau) - exp((t[j-1] - t[n])/tau)`` decay with age.  The
    series is cut into blocks of ``horizon * tau``; a row needs the running sum
    of its own block and the total of the block before (older terms weigh
    less than exp(-horizon), below double precision), each computed against
    its block start so the exponentials stay bounded.  The start value (first
    sample, or the mean up to the end of the warm-up) enters as its own
    decaying term.  Rows with equal times keep one order throughout, so each
    of them includes the latest step.
    """
    tau_us = tau_s * 1e6
    block_us = int(horizon * tau_us)
    t = F.unix_micros(F.col(ts))
    numbered = number_rows(series, key, [ts], F.floor(t / block_us), "_p")
    numbered = numbered.withColumn("_t", t)
    # Used by four branches below: compute it once.
    with_prev = value_at_offset(numbered, key, "_p", ["_t", x], 1, "_prev").checkpoint(eager=True)
    # Start of each key: first time, end of warm-up and the mean up to it.
    first = with_prev.groupBy(key).agg(F.min("_t").alias("_t0"))
    start = (with_prev.join(first, key)
             .where(F.col("_t") - F.col("_t0") >= int(warmup_s * 1e6))
             .groupBy(key).agg(F.min("_t").alias("_ts"), F.first("_t0").alias("_t0")))
    start_mean = (with_prev.join(start, key).where(F.col("_t") <= F.col("_ts"))
                  .groupBy(key).agg(F.avg(x).alias("_e0")))
    start = start.join(start_mean, key)
    rows = with_prev.join(start, key)
    blk = F.floor(F.col("_t") / block_us)
    ref = blk * block_us
    u = F.when(F.col("_t") > F.col("_ts"),
               (F.exp((F.col("_t") - ref) / tau_us) - F.exp((F.col("_t_prev") - ref) / tau_us))
               * F.col(x + "_prev")).otherwise(F.lit(0.0))
    rows = rows.withColumn("_blk", blk).withColumn("_u", u)
    running = F.sum("_u").over(Window.partitionBy(key, "_blk").orderBy("_p").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_c", running)
    totals = rows.groupBy(key, "_blk").agg(F.sum("_u").alias("_tot")).select(
        key, (F.col("_blk") + 1).alias("_blk"), "_tot")
    rows = rows.join(totals, [key, "_blk"], "left")
    carried = F.col("_c") + F.coalesce(F.col("_tot"), F.lit(0.0)) * math.exp(-horizon)
    value = (F.exp((F.col("_blk") * block_us - F.col("_t")) / tau_us) * carried
             + F.exp((F.col("_ts") - F.col("_t")) / tau_us) * F.col("_e0"))
    return rows.select(*series.columns,
                       F.when(F.col("_t") >= F.col("_ts"), value).alias("ema"))


def time_ema(spark: SparkSession, base: str, tau_s: float = 60.0,
             warmup_s: float = 0.0) -> DataFrame:
    """Exponential moving average of voltage per node (previous-point form)."""
    s = samples(parsed(spark, base)).select("node_id", "event_ts", "psp_v")
    return ema(s, "node_id", "event_ts", "psp_v", tau_s, warmup_s)


AGGREGATE_SPECS = [
    ("mean_psp_v_1s", "mean", "psp_v", 1), ("mean_psp_v_5s", "mean", "psp_v", 5),
    ("mean_psp_v_60s", "mean", "psp_v", 60),
    ("var_psp_v_5s", "var", "psp_v", 5), ("var_psp_v_60s", "var", "psp_v", 60),
    ("var_f1_5s", "var", "f1", 5), ("var_f1_60s", "var", "f1", 60),
    ("min_psp_v_5s", "min", "psp_v", 5), ("max_psp_v_5s", "max", "psp_v", 5),
    ("min_psp_v_60s", "min", "psp_v", 60), ("max_psp_v_60s", "max", "psp_v", 60),
]


def decimated_samples(rows: DataFrame, unit: int) -> DataFrame:
    return decimate(rows, unit).where(F.col("psp_v").isNotNull())


def aggregate_rows(rows: DataFrame, unit: int = 50) -> DataFrame:
    s = decimated_samples(rows, unit).select("node_id", "event_ts", "msg_id", "psp_v", "f1")
    out = bucketed_rolling(s, "node_id", "event_ts", AGGREGATE_SPECS, TIME_BUCKET_S)
    return out.select("node_id", "event_ts", "msg_id", *[n for n, *_ in AGGREGATE_SPECS])


def stream_aggregates_batch(spark: SparkSession, base: str, unit: int = 50) -> DataFrame:
    """Rolling voltage and frequency statistics over the decimated feed (batch form)."""
    return aggregate_rows(parsed(spark, base), unit).drop("msg_id")


def lag_diff_features(spark: SparkSession, base: str, k: int = 0, n: int = 50) -> DataFrame:
    """x = 1 s mean voltage; its value k samples back and (k + n back) - (k back)."""
    agg = aggregate_rows(parsed(spark, base)).select(
        "node_id", "event_ts", "msg_id", F.col("mean_psp_v_1s").alias("x"))
    numbered = number_rows(agg, "node_id", ["event_ts", "msg_id"],
                           F.floor(F.unix_seconds("event_ts") / TIME_BUCKET_S), "_p")
    numbered = numbered.checkpoint(eager=True)
    with_k = value_at_offset(numbered, "node_id", "_p", ["x"], k, "_k") if k else \
        numbered.withColumn("x_k", F.col("x"))
    with_kn = value_at_offset(with_k, "node_id", "_p", ["x"], k + n, "_kn")
    return with_kn.select("node_id", "event_ts", "x", F.col("x_k").alias("lag_k"),
                          (F.col("x_kn") - F.col("x_k")).alias("diff"))


def moving_average_rows(rows: DataFrame, presets=PRESETS) -> DataFrame:
    """Per node and preset: trailing mean of decimated samples, stamped one horizon ahead."""
    out = None
    for p in presets:
        s = decimated_samples(rows, p.unit).select("node_id", "msg_id", "event_ts", "psp_v")
        k = number_rows(s, "node_id", ["msg_id"], F.floor(F.col("msg_id") / MSG_BUCKET), "k")
        rolled = bucketed_rolling(k, "node_id", "event_ts",
                                  [("value", "mean", "psp_v", p.window_s)], TIME_BUCKET_S)
        ahead_ms = p.unit * 20 * p.horizon
        one = rolled.where(F.col("k") % p.frequency == 0).select(
            "node_id", F.lit(p.name).alias("preset"), F.col("event_ts").alias("issued_ts"),
            (F.col("event_ts") + F.expr(f"INTERVAL {ahead_ms} MILLISECONDS")).alias("target_ts"),
            "value")
        out = one if out is None else out.unionByName(one)
    return out


def moving_average_forecast(spark: SparkSession, base: str) -> DataFrame:
    return moving_average_rows(parsed(spark, base))


def discover_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Each node seen on an ``spm/`` topic once, with its first receipt and message."""
    msgs = read_table(spark, base, "phasor_messages").where(F.col("topic").startswith("spm/"))
    return msgs.groupBy(F.substring("topic", 5, 1 << 30).alias("node_id")).agg(
        F.min("received_at").alias("first_seen"), F.min("msg_id").alias("first_msg_id"))


def route_topics(spark: SparkSession, base: str) -> DataFrame:
    """Topic of every outbound row: 'prediction/ma/<horizon s>/<node>' or 'spm/<node>'."""
    rows = parsed(spark, base)
    preds = moving_average_rows(rows)
    horizon_s = F.floor((F.unix_micros("target_ts") - F.unix_micros("issued_ts")) / 1_000_000)
    pred = preds.select(
        F.lit("prediction").alias("kind"), "node_id", F.col("issued_ts").alias("ts"),
        F.col("preset").alias("ref"),
        F.concat_ws("/", F.lit("prediction"), F.lit("ma"), horizon_s.cast("string"),
                    "node_id").alias("topic"))
    raw = rows.select(F.lit("raw").alias("kind"), "node_id", F.col("event_ts").alias("ts"),
                      F.col("msg_id").cast("string").alias("ref"),
                      F.concat(F.lit("spm/"), "node_id").alias("topic"))
    return pred.unionByName(raw)


# Number of weights of each preset's online model.
WEIGHT_COUNTS = {"5s": 12, "1min": 16, "5min": 16, "15min": 17}


def latest_weights(weights: DataFrame) -> DataFrame:
    """Latest snapshot per (node, preset) with a validity flag and snapshot count."""
    latest = weights.groupBy("node_id", "preset").agg(
        F.max_by(F.struct("saved_at", "rows_seen", "weights"),
                 F.struct("saved_at", "rows_seen")).alias("_w"),
        F.count(F.lit(1)).alias("n_snapshots"))
    size = F.create_map(*[x for kv in WEIGHT_COUNTS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    ok = (F.size("_w.weights") == size[F.col("preset")]) & F.forall(
        "_w.weights", lambda v: ~F.isnan(v) & v.isNotNull())
    return latest.select("node_id", "preset", "_w.saved_at", "_w.rows_seen", "_w.weights",
                         F.coalesce(ok, F.lit(False)).alias("valid"), "n_snapshots")


def latest_model_weights(spark: SparkSession, base: str) -> DataFrame:
    return latest_weights(read_table(spark, base, "model_weights"))

