"""Wide meter readings: merging partial records and melting to long rows.

A reading arrives as one or more partial records sharing ``(node_id, stamp)``;
a channel missing from a partial record is 0.0.  For each channel the merged
value is the non-null, non-zero value of the record that arrived first (lowest
``seq``); failing that 0.0 when some record holds 0.0; otherwise null.

The merge is kept as a per-channel *merge state* ``(best_seq, best_value,
has_zero)``.  Combining two states takes the lower ``best_seq`` and ORs
``has_zero``; the operation is associative, commutative and idempotent, so
batches, late partial records and replays can be folded in any order and
give the same reading.  Spark evaluates the state with partial (map-side)
aggregation, so only one row per key and map task crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COLS = ("seq", "node_id", "stamp")
SERIES_KEY = ["sensor_id", "ts"]


def channel_columns(df: DataFrame) -> list[str]:
    """The measurement columns of a wide reading table (all but the keys)."""
    return [c for c in df.columns if c not in KEY_COLS]


def _usable(c: Column) -> Column:
    return c.isNotNull() & (c != 0)


def merge_state_aggs(channels: Sequence[str]) -> list[Column]:
    """Aggregates giving ``<c>__seq``, ``<c>__val`` and ``<c>__zero`` per channel."""
    aggs = []
    for c in channels:
        col = F.col(c)
        seq_if = F.when(_usable(col), F.col("seq"))
        aggs += [F.min(seq_if).alias(f"{c}__seq"),
                 F.min_by(col, seq_if).alias(f"{c}__val"),
                 F.bool_or(col == 0).alias(f"{c}__zero")]
    return aggs


def fold_reading_states(states: DataFrame, channels: Sequence[str]) -> DataFrame:
    """One row per ``(node_id, stamp)`` from merge states of the same readings, one row each."""
    aggs = []
    for c in channels:
        aggs += [F.min(f"{c}__seq").alias(f"{c}__seq"),
                 F.min_by(f"{c}__val", f"{c}__seq").alias(f"{c}__val"),
                 F.bool_or(f"{c}__zero").alias(f"{c}__zero")]
    return states.groupBy("node_id", "stamp").agg(*aggs)


def merged_value(c: str) -> Column:
    """The merged channel value from its merge state."""
    return F.coalesce(F.col(f"{c}__val"),
                      F.when(F.col(f"{c}__zero"), F.lit(0.0))).alias(c)


def merge_partial_readings(readings: DataFrame,
                           channels: Sequence[str] | None = None) -> DataFrame:
    """One row per ``(node_id, stamp)`` with merged channels.

    Adds ``n_parts`` (distinct ``seq``) and ``first_seq``.  Exact repeats of a
    record (same ``seq``) change nothing.
    """
    channels = list(channels or channel_columns(readings))
    state = readings.groupBy("node_id", "stamp").agg(
        F.count_distinct("seq").alias("n_parts"),
        F.min("seq").alias("first_seq"),
        *merge_state_aggs(channels))
    return state.select("node_id", "stamp", "n_parts", "first_seq",
                        *[merged_value(c) for c in channels])


def state_value(best_value: Column, has_zero: Column) -> Column:
    return F.coalesce(best_value, F.when(has_zero, F.lit(0.0)))


def fold_states(rows: DataFrame) -> DataFrame:
    """One row per (sensor_id, ts) from long rows that carry merge states."""
    best_value = F.when(F.col("best_seq").isNotNull(), F.col("value"))
    rest = [c for c in rows.columns if c not in (*SERIES_KEY, "value", "best_seq", "has_zero")]
    folded = rows.groupBy(*SERIES_KEY).agg(
        *[F.first(c).alias(c) for c in rest],
        F.min("best_seq").alias("best_seq"),
        F.min_by(best_value, F.col("best_seq")).alias("_best"),
        F.bool_or("has_zero").alias("has_zero"))
    return folded.withColumn("value", state_value(F.col("_best"), F.col("has_zero"))).select(*rows.columns)


def combine_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Resolver for the measurement table: fold stored and new merge states."""
    return fold_states(old.select(*new.columns).unionByName(new))
