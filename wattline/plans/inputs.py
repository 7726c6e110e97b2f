"""Shared inputs of the jobs: the cleaned registry and the long meter rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.ids import sensor_name
from wattline.operators.catalog import attach_types
from wattline.operators.readings import channel_columns, merge_state_aggs, state_value
from wattline.operators.sites import attach_coordinates, site_registry
from wattline.sources.tables import read_table

MEASUREMENT_COLUMNS = ["sensor_id", "node_id", "channel", "phenomenon", "unit",
                       "ts", "value", "lat", "lng"]


def registry(spark: SparkSession, base: str) -> DataFrame:
    return site_registry(read_table(spark, base, "meter_sites"))


def meter_rows_from(readings: DataFrame, registry_df: DataFrame, catalog: DataFrame,
                    layout: str, channels: Sequence[str] | None = None,
                    keep_nulls: bool = False) -> DataFrame:
    """Long measurement rows (plus merge state) from wide readings.

    Columns: the measurement columns, then ``best_seq`` and ``has_zero`` (the
    merge state, kept so later batches can be folded in) and ``day``.
    Restricting ``channels`` prunes the Parquet scan to those columns.
    """
    channels = list(channels or channel_columns(readings))
    return rows_from_states(reading_states(readings, channels), registry_df, catalog, layout, channels, keep_nulls)


def reading_states(readings: DataFrame, channels: Sequence[str]) -> DataFrame:
    """The merge state of every reading: one row per (node_id, stamp), three columns per channel."""
    readings = readings.select("seq", "node_id", "stamp", *channels)
    return readings.groupBy("node_id", "stamp").agg(*merge_state_aggs(channels))


def rows_from_states(state: DataFrame, registry_df: DataFrame, catalog: DataFrame, layout: str,
                     channels: Sequence[str], keep_nulls: bool = False) -> DataFrame:
    """The rows of ``meter_rows_from`` from readings that are already merged."""
    return melt_states(attach_coordinates(state, registry_df), catalog, layout, channels, keep_nulls)


def melt_states(state: DataFrame, catalog: DataFrame, layout: str, channels: Sequence[str],
                keep_nulls: bool = False, carried: Sequence[str] = ()) -> DataFrame:
    """One row per channel of merged readings that have coordinates; ``carried`` columns come last."""
    per_channel = F.array(*[
        F.struct(F.lit(c).alias("channel"),
                 F.col(f"{c}__seq").alias("best_seq"),
                 F.col(f"{c}__val").alias("best_value"),
                 F.col(f"{c}__zero").alias("has_zero"))
        for c in channels])
    long = state.select("node_id", "stamp", "lat", "lng", *carried, F.inline(per_channel))
    long = long.withColumn("value", state_value(F.col("best_value"), F.col("has_zero")))
    if not keep_nulls:
        long = long.where(F.col("value").isNotNull())
    long = attach_types(long, catalog, layout)
    ts = F.timestamp_seconds("stamp")
    return long.select(
        sensor_name(F.col("node_id"), F.col("phenomenon"), F.col("channel")).alias("sensor_id"),
        "node_id", "channel", "phenomenon", "unit", ts.alias("ts"), "value", "lat", "lng",
        "best_seq", F.coalesce("has_zero", F.lit(False)).alias("has_zero"),
        F.to_date(ts).alias("day"), *carried)


def meter_rows(spark: SparkSession, base: str, channels: Sequence[str] | None = None,
               table: str = "meter_readings", layout: str = "total",
               keep_nulls: bool = False) -> DataFrame:
    """The rows meter ingest writes, computed lazily without writing them."""
    return meter_rows_from(read_table(spark, base, table), registry(spark, base),
                           read_table(spark, base, "channel_catalog"), layout,
                           channels, keep_nulls)


def power_series(spark: SparkSession, base: str) -> DataFrame:
    """(sensor_id, ts, value) of consumed real power, the forecast target."""
    return meter_rows(spark, base, channels=["pc"]).select("sensor_id", "ts", "value")


def power_history(spark: SparkSession, base: str, as_of=None,
                  days: int = 60) -> tuple[DataFrame, dt.datetime]:
    """Power series of the ``days`` up to ``as_of`` and the ``as_of`` used.

    The default ``as_of`` is the newest reading with a consumed-power value
    (a merged value is null only when every record of the reading is), read
    from the raw records; the window is then a literal ``stamp`` range pushed
    to the Parquet scan, so only the history the forecast needs is read.
    """
    raw = read_table(spark, base, "meter_readings")
    hi_s = (int(as_of.timestamp()) if as_of is not None
            else raw.where(F.col("pc").isNotNull()).agg(F.max("stamp")).first()[0])
    window = raw.where((F.col("stamp") >= hi_s - days * 86400) & (F.col("stamp") <= hi_s))
    series = meter_rows_from(window, registry(spark, base),
                             read_table(spark, base, "channel_catalog"), "total",
                             channels=["pc"]).select("sensor_id", "ts", "value")
    return series, dt.datetime.fromtimestamp(hi_s, dt.timezone.utc)
