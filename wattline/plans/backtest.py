"""Choosing a sensor's load forecast by how simple methods did on its own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.operators.resample import HOUR_US, fill_previous
from wattline.plans.baseline import WEEK_H, store_forecasts
from wattline.plans.inputs import power_series
from wattline.session import table_path
from wattline.sources.tables import namespace_of

METHODS = ["ma", "seasonal_mean", "day"]      # in the order that breaks ties
AHEAD_H = 24


def simple_forecasts(series: DataFrame) -> DataFrame:
    """The hourly grid of each series and the day after it, with one column per method.

    ``fresh`` marks grid slots with a reading in the hour up to them.
    """
    w = Window.partitionBy("sensor_id").orderBy("k")
    weeks = [F.lag("value", WEEK_H * j).over(w) for j in range(1, 6)]
    grid = fill_previous(series, extend_us=AHEAD_H * HOUR_US).select(
        "sensor_id", "k", "ts", "value", "on_grid", weeks[0].alias("ma"), (sum(weeks[1:], weeks[0]) / 5).alias("seasonal_mean"),
        F.lag("value", 24).over(w).alias("day"))
    t = F.unix_micros("ts")
    first = series.groupBy("sensor_id").agg(F.min(t).alias("t0"))
    fresh = series.join(first, "sensor_id").select(
        "sensor_id", F.ceil((t - F.col("t0")) / HOUR_US).cast("long").alias("k"), F.lit(True).alias("fresh")).distinct()
    return grid.join(fresh, ["sensor_id", "k"], "left").withColumn("fresh", F.col("on_grid") & F.col("fresh").isNotNull())


def method_errors(forecasts: DataFrame) -> DataFrame:
    """Per sensor: the scored slots, and the median absolute error of each method over them."""
    scored = F.col("fresh") & F.col("ma").isNotNull() & F.col("seasonal_mean").isNotNull() & F.col("day").isNotNull()
    return forecasts.groupBy("sensor_id").agg(
        F.count_if(scored).alias("n_scored"), *[F.median(F.when(scored, F.abs(F.col(m) - F.col("value")))).alias(m) for m in METHODS])


def best_baseline_forecast(spark: SparkSession, base: str, path: str | None = None, errors_path: str | None = None) -> DataFrame:
    """Next-day forecasts of every power sensor by the method with the smallest error on its history.

    All methods' errors are saved, and the forecasts go into the forecast table as method ``best``.
    """
    forecasts = simple_forecasts(power_series(spark, base)).checkpoint()
    long = F.inline(F.array(*[F.struct(F.lit(i).alias("turn"), F.lit(m).alias("method"), F.col(m).alias("error")) for i, m in enumerate(METHODS)]))
    saved = table_path(spark, "baseline_errors", errors_path, namespace_of(base))
    method_errors(forecasts).select("sensor_id", "n_scored", long).write.mode("overwrite").parquet(saved)
    best = (spark.read.parquet(saved).groupBy("sensor_id", "n_scored")
            .agg(F.min(F.struct("error", "turn", "method")).alias("best")).select("sensor_id", "n_scored", "best.method", "best.error"))
    value = F.coalesce(*[F.when(F.col("method") == m, F.col(m)) for m in METHODS])
    issued = forecasts.where("on_grid").groupBy("sensor_id").agg(F.max("ts").alias("issued_at"))
    rows = (forecasts.where("not on_grid").join(best, "sensor_id").join(issued, "sensor_id")
            .select("sensor_id", "issued_at", F.col("ts").alias("target_ts"), "method", value.alias("value"), "error", "n_scored").checkpoint())
    store_forecasts(spark, base, rows.select("sensor_id", F.lit("best").alias("method"), "issued_at", "target_ts", "value"), path)
    return rows.drop("issued_at")
