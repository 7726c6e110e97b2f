"""Short-term feature vectors of the phasor feed, per node and preset.

For each preset the feed is decimated to one message in ``unit``; trailing
aggregates are computed over the samples, and the vector lists current
aggregates, their differences ``diff(x, n)`` (x n samples back minus x now)
and lagged values at four earlier offsets, in a fixed order.  A vector is
emitted every ``frequency`` samples once ``buffer`` samples have been seen.
Lags are position joins on (node, position - m), never a per-node window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.ordered import bucketed_rolling, number_rows, values_at_offsets
from wattline.plans.phasor import MSG_BUCKET, TIME_BUCKET_S, decimated_samples, ema, parsed


RELAYED_EVERY = 50
RELAYED_AFTER = 1 << 40          # relayed messages are numbered on their own, and come after the others


@dataclass(frozen=True)
class FeatureSpec:
    """One preset: decimation unit, emit frequency and buffer (in samples),
    the windows (name -> statistic, column, seconds), the 'now' features, and
    lag features at each of ``offsets`` samples back."""
    name: str
    unit: int
    frequency: int
    buffer: int
    windows: dict
    now: list
    offsets: list
    at_offset: list
    horizon: int = 0
    target_s: int = 1
    baseline_s: int = 5


# Features are ("x", name) for a window value, or ("diff", name, n).
FEATURE_SPECS = [
    FeatureSpec("5s", 1, 50, 300,
                {"m1s": ("mean", "psp_v", 1), "m5s": ("mean", "psp_v", 5),
                 "fv5s": ("var", "f1", 5), "v5s": ("var", "psp_v", 5),
                 "lo5s": ("min", "psp_v", 5), "hi5s": ("max", "psp_v", 5)},
                [("x", "m5s"), ("x", "ema60s"), ("x", "fv5s"), ("x", "v5s"), ("x", "lo5s"),
                 ("x", "hi5s"), ("diff", "m1s", 50), ("diff", "m1s", 250)],
                [50, 100, 150, 200], [("diff", "m1s", 50)], 250, 1, 5),
    FeatureSpec("1min", 50, 10, 310,
                {"m1m": ("mean", "psp_v", 60), "m5m": ("mean", "psp_v", 300),
                 "fv1m": ("var", "f1", 60), "v1m": ("var", "psp_v", 60),
                 "lo1m": ("min", "psp_v", 60), "hi1m": ("max", "psp_v", 60)},
                [("x", "m1m"), ("x", "m5m"), ("x", "fv1m"), ("x", "v1m"), ("x", "lo1m"),
                 ("x", "hi1m"), ("diff", "m1m", 60), ("diff", "m5m", 300)],
                [60, 120, 180, 240], [("x", "m1m"), ("diff", "m1m", 60)], 60, 1, 60),
    FeatureSpec("5min", 50, 10, 1510,
                {"m5m": ("mean", "psp_v", 300), "m15m": ("mean", "psp_v", 900),
                 "fv5m": ("var", "f1", 300), "v5m": ("var", "psp_v", 300),
                 "lo5m": ("min", "psp_v", 300), "hi5m": ("max", "psp_v", 300)},
                [("x", "m5m"), ("x", "m15m"), ("x", "fv5m"), ("x", "v5m"), ("x", "lo5m"),
                 ("x", "hi5m"), ("diff", "m5m", 60), ("diff", "m15m", 300)],
                [300, 600, 900, 1200], [("x", "m5m"), ("diff", "m5m", 300)], 300, 5, 300),
    FeatureSpec("15min", 50, 10, 4510,
                {"m5m": ("mean", "psp_v", 300), "m15m": ("mean", "psp_v", 900),
                 "m1h": ("mean", "psp_v", 3600), "fv15m": ("var", "f1", 900),
                 "v15m": ("var", "psp_v", 900), "lo15m": ("min", "psp_v", 900),
                 "hi15m": ("max", "psp_v", 900)},
                [("x", "m5m"), ("x", "m15m"), ("x", "m1h"), ("x", "fv15m"), ("x", "v15m"),
                 ("x", "lo15m"), ("x", "hi15m"), ("diff", "m15m", 90), ("diff", "m1h", 3600)],
                [900, 1800, 2700, 3600], [("x", "m15m"), ("diff", "m15m", 900)], 900, 5, 900),
]


def _needed_lags(spec: FeatureSpec) -> dict[str, set[int]]:
    lags: dict[str, set[int]] = {}
    for f in spec.now:
        if f[0] == "diff":
            lags.setdefault(f[1], set()).add(f[2])
    for o in spec.offsets:
        for f in spec.at_offset:
            lags.setdefault(f[1], set()).add(o)
            if f[0] == "diff":
                lags[f[1]].add(o + f[2])
    return lags


def feature_vectors(rows: DataFrame, spec: FeatureSpec, relayed: DataFrame | None = None) -> DataFrame:
    """node_id, preset, event_ts, pos and the ordered feature array of one preset.

    ``relayed`` holds later messages of the feed of which only one in
    ``RELAYED_EVERY`` was passed on: each is a sample of the presets that thin
    the feed as much.
    """
    sample = ["node_id", "msg_id", "event_ts", "psp_v", "f1"]
    s = decimated_samples(rows, spec.unit).select(*sample)
    if relayed is not None and spec.unit == RELAYED_EVERY:
        later = relayed.where(F.col("psp_v").isNotNull()).withColumn("msg_id", F.col("msg_id") + RELAYED_AFTER)
        s = s.unionByName(later.select(*sample))
    s = number_rows(s, "node_id", ["msg_id"], F.floor(F.col("msg_id") / MSG_BUCKET), "p")
    return vectors_from_samples(s, spec)


def max_lag(spec: FeatureSpec) -> int:
    return max((m for ms in _needed_lags(spec).values() for m in ms), default=0)


def vectors_from_samples(s: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Feature vectors from numbered samples (node_id, msg_id, event_ts, psp_v, f1, p)."""
    windows = [(n, st, c, size) for n, (st, c, size) in spec.windows.items()]
    windows += [("_target", "mean", "psp_v", spec.target_s),
                ("_baseline", "mean", "psp_v", spec.baseline_s)]
    s = bucketed_rolling(s, "node_id", "event_ts", windows, TIME_BUCKET_S).checkpoint(eager=True)
    if any(f[1] == "ema60s" for f in spec.now):
        s = ema(s, "node_id", "event_ts", "psp_v", 60.0).withColumnRenamed("ema", "ema60s")
    s = values_at_offsets(s, "node_id", "p", _needed_lags(spec))

    def lagged(name: str, m: int):
        return F.col(name) if m == 0 else F.col(f"{name}_{m}")

    def value(f, offset: int = 0):
        if f[0] == "x":
            return lagged(f[1], offset)
        return lagged(f[1], offset + f[2]) - lagged(f[1], offset)

    parts = [value(f) for f in spec.now]
    parts += [value(f, o) for o in spec.offsets for f in spec.at_offset]
    emit = (F.col("p") + 1 >= spec.buffer) & (F.col("p") % spec.frequency == 0)
    return s.where(emit).select("node_id", F.lit(spec.name).alias("preset"), "event_ts", "p",
                                F.array(*parts).alias("features"),
                                F.col("_target").alias("target"),
                                F.col("_baseline").alias("baseline"))


def stream_features(spark: SparkSession, base: str) -> DataFrame:
    """Feature vectors of every node and preset over the whole feed."""
    rows = parsed(spark, base)
    out = None
    for spec in FEATURE_SPECS:
        one = feature_vectors(rows, spec)
        out = one if out is None else out.unionByName(one)
    return out.withColumnRenamed("p", "pos").drop("target", "baseline")


def all_feature_vectors(rows: DataFrame, relayed: DataFrame | None = None) -> DataFrame:
    """Feature vectors with the current target and baseline value, all presets."""
    out = None
    for spec in FEATURE_SPECS:
        one = feature_vectors(rows, spec, relayed)
        out = one if out is None else out.unionByName(one)
    return out.withColumnRenamed("p", "pos")
