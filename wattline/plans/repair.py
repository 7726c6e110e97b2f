"""Spikes in power series: found by a trailing median, set aside, and repaired."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.plans.inputs import power_series
from wattline.session import table_path
from wattline.sources.tables import namespace_of


def trailing_median(series: DataFrame, window: dt.timedelta) -> DataFrame:
    """(sensor_id, ts, value, block, median): the exact median of ``[ts - window, ts]`` at each reading.

    A group holds one block of a sensor, as long as the window, and the block before it.
    """
    width = int(window.total_seconds() * 1_000_000)

    def medians(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ts")
        values = rows.set_index(pd.DatetimeIndex(rows["ts"]))["value"]
        rows["median"] = values.rolling(pd.Timedelta(window), closed="both").median().to_numpy()
        return rows.loc[rows["home"] == key[1], ["sensor_id", "ts", "value", "home", "median"]].rename(columns={"home": "block"})

    home = F.floor(F.unix_micros("ts") / width)
    spread = series.select("sensor_id", "ts", "value", home.alias("home"), F.explode(F.array(home, home + 1)).alias("block"))
    return spread.groupBy("sensor_id", "block").applyInPandas(
        medians, "sensor_id string, ts timestamp, value double, block long, median double")


def repair_spikes(series: DataFrame, window: dt.timedelta = dt.timedelta(days=7), factor: float = 10.0) -> DataFrame:
    """Flag readings above ``factor`` times their trailing median and put the latest sound value in their place.

    The latest sound value of earlier blocks comes from one row per block, so no task sees a whole series.
    """
    flagged = trailing_median(series, window).withColumn(
        "spike", (F.col("median") > 0) & (F.col("value") > factor * F.col("median"))).checkpoint()
    sound = F.when(~F.col("spike"), F.col("value"))
    before = Window.partitionBy("sensor_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (flagged.groupBy("sensor_id", "block").agg(F.max_by("value", F.when(~F.col("spike"), F.col("ts"))).alias("latest"))
               .select("sensor_id", "block", F.last("latest", ignorenulls=True).over(before).alias("carried")))
    inside = Window.partitionBy("sensor_id", "block").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    return (flagged.withColumn("latest", F.last(sound, ignorenulls=True).over(inside)).join(carried, ["sensor_id", "block"])
            .select("sensor_id", "ts", "value", "median", "spike", F.coalesce("latest", "carried").alias("repaired")))


def power_spike_repair(spark: SparkSession, base: str, window: dt.timedelta = dt.timedelta(days=7), factor: float = 10.0,
                       path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Every power series with its spikes repaired; the spikes are also written to a table of their own."""
    out = table_path(spark, "repaired_power", path, namespace_of(base))
    repair_spikes(power_series(spark, base), window, factor).write.mode("overwrite").parquet(out)
    repaired = spark.read.parquet(out)
    repaired.where("spike").write.mode("overwrite").parquet(table_path(spark, "power_spikes", quarantine_path, namespace_of(base)))
    return repaired
