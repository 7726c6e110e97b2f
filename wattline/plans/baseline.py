"""Hourly gap filling and seasonal day-ahead baselines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.operators.ordered import bucketed_rolling
from wattline.operators.resample import HOUR_US, fill_next, fill_previous
from wattline.operators.rolling import NAMED_AGGREGATES
from wattline.operators.tables import newest_wins, upsert
from wattline.plans.inputs import meter_rows, power_history, power_series
from wattline.session import table_path
from wattline.sources.tables import namespace_of

WEEK_H = 168
FORECAST_COLUMNS = ["sensor_id", "method", "issued_at", "target_ts", "value"]


def hourly_fill_previous(spark: SparkSession, base: str) -> DataFrame:
    """Power series on an hourly grid anchored at each first reading, gaps
    filled with the latest earlier value; flag 1 marks observed slots."""
    grid = fill_previous(power_series(spark, base))
    return grid.select("sensor_id", "ts", "value", "flag")


def hourly_fill_next(spark: SparkSession, base: str, start=None) -> DataFrame:
    """Power series on whole hours, each slot taking the first reading at or after it."""
    return fill_next(power_series(spark, base), start=start)


def gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Per power series: slots, filled slots, the first filled slot and the
    longest run of consecutive filled slots in hours."""
    grid = fill_previous(power_series(spark, base))
    filled = grid.where(F.col("flag") == 0)
    run = F.col("k") - F.row_number().over(Window.partitionBy("sensor_id").orderBy("k"))
    runs = (filled.select("sensor_id", run.alias("run"))
            .groupBy("sensor_id", "run").agg(F.count(F.lit(1)).alias("len"))
            .groupBy("sensor_id").agg(F.max("len").alias("longest")))
    totals = grid.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_slots"),
        F.count_if(F.col("flag") == 0).alias("n_filled"),
        F.min(F.when(F.col("flag") == 0, F.col("ts"))).alias("first_gap"))
    return totals.join(runs, "sensor_id", "left").select(
        "sensor_id", "n_slots", "n_filled", "first_gap",
        F.coalesce("longest", F.lit(0)).cast("long").alias("longest_gap_h"))


def named_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """The twelve named trailing aggregates of every power series at each reading.

    Windows are evaluated per (series, 30-day bucket) with the bucket before
    as context, so a long or busy series is spread over many tasks.
    """
    specs = [(n, s, "value", size) for n, s, size in NAMED_AGGREGATES]
    return bucketed_rolling(power_series(spark, base), "sensor_id", "ts", specs).drop("value")


def _forecast_grid(series: DataFrame, as_of, history: dt.timedelta | None,
                   ahead_h: int = 24) -> DataFrame:
    """The backward-filled grid of each series, extended ``ahead_h`` hours past
    its last reading, restricted to ``[as_of - history, as_of]``."""
    if history is not None:
        series = series.where((F.col("ts") >= as_of - F.expr(
            f"INTERVAL {int(history.total_seconds())} SECONDS")) & (F.col("ts") <= as_of))
    return fill_previous(series, extend_us=ahead_h * HOUR_US)


def _default_as_of(series: DataFrame):
    return series.select(F.max("ts")).scalar()


def seasonal_naive(grid: DataFrame, season_h: int = WEEK_H) -> DataFrame:
    """The grid value one season earlier, for every slot of the grid.

    The grid is dense in k, so ``lag(season)`` on rows is a lag in hours; the
    window reuses the grid's partitioning by series.
    """
    w = Window.partitionBy("sensor_id").orderBy("k")
    return grid.withColumn("forecast", F.lag("value", season_h).over(w))


def seasonal_average(grid: DataFrame, n: int = 5, season_h: int = WEEK_H,
                     skip_filled: bool = False) -> DataFrame:
    """Mean of the same slot over the last ``n`` seasons; null with fewer than n."""
    if not skip_filled:
        w = Window.partitionBy("sensor_id").orderBy("k")
        lags = [F.lag("value", season_h * j).over(w) for j in range(1, n + 1)]
        total = sum(lags[1:], lags[0])
        return grid.withColumn("forecast", total / n)
    # Same slot of the season: its own window, nested in the series partitioning.
    w = (Window.partitionBy("sensor_id", F.col("k") % season_h).orderBy("k")
         .rowsBetween(Window.unboundedPreceding, -1))
    seen = grid.withColumn(
        "_seen", F.collect_list(F.when(F.col("flag") == 1, F.col("value"))).over(w))
    recent = F.slice("_seen", -n, n)
    mean = F.aggregate(recent, F.lit(0.0), lambda acc, x: acc + x) / n
    return seen.withColumn("forecast", F.when(F.size("_seen") >= n, mean)).drop("_seen")


def store_forecasts(spark: SparkSession, base: str, rows: DataFrame, path: str | None) -> DataFrame:
    """Upsert forecasts into the forecast table; a later forecast of the same hour replaces the stored one."""
    out = table_path(spark, "forecasts", path, namespace_of(base))
    rows = rows.withColumn("day", F.to_date("target_ts"))
    written = upsert(spark, rows, out, "day", newest_wins(["sensor_id", "method", "target_ts"]))
    return written.select(*FORECAST_COLUMNS)


def day_ahead_forecasts(series: DataFrame, as_of=None, method: str = "ma",
                        history: dt.timedelta = dt.timedelta(days=60),
                        lookback: dt.timedelta = dt.timedelta(hours=48),
                        n_weeks: int = 5, skip_filled: bool = False) -> DataFrame:
    """Day-ahead forecasts for every series from one plan, no per-sensor loop.

    ``method`` 'ma' is the value one week earlier; 'seasonal_mean' the mean of
    the same hour over ``n_weeks`` weeks.  Targets run from the first slot at
    or after ``as_of - lookback`` to 24 h past each series' last reading.
    """
    as_of_col = (F.lit(as_of).cast("timestamp") if as_of is not None
                 else _default_as_of(series))
    grid = _forecast_grid(series, as_of_col, history)
    if method == "ma":
        scored = seasonal_naive(grid)
    elif method == "seasonal_mean":
        scored = seasonal_average(grid, n_weeks, skip_filled=skip_filled)
    else:
        raise ValueError(f"unknown method {method}")
    start = as_of_col - F.expr(f"INTERVAL {int(lookback.total_seconds())} SECONDS")
    return scored.where(F.col("ts") >= start).select(
        "sensor_id", F.lit(method).alias("method"), as_of_col.alias("issued_at"),
        F.col("ts").alias("target_ts"), F.col("forecast").alias("value"))


def day_ahead_baseline(spark: SparkSession, base: str, as_of=None,
                       path: str | None = None) -> DataFrame:
    """Week-ago forecasts for every power sensor, upserted into the forecast table."""
    series, as_of = power_history(spark, base, as_of)
    rows = day_ahead_forecasts(series, as_of)
    return store_forecasts(spark, base, rows, path)


def seasonal_mean(spark: SparkSession, base: str, as_of=None, n_weeks: int = 5,
                  skip_filled: bool = False) -> DataFrame:
    """Mean of the same hour over the last ``n_weeks`` weeks, for every power sensor."""
    series, as_of = power_history(spark, base, as_of)
    return day_ahead_forecasts(series, as_of, "seasonal_mean",
                               n_weeks=n_weeks, skip_filled=skip_filled)


def seasonal_naive_all_sensors(spark: SparkSession, base: str) -> DataFrame:
    """Week-ago baseline for every meter series of every channel, whole history."""
    series = meter_rows(spark, base).select("sensor_id", "ts", "value")
    as_of = _default_as_of(series)
    grid = seasonal_naive(fill_previous(series, extend_us=24 * HOUR_US))
    return grid.where(F.col("k") >= WEEK_H).select(
        "sensor_id", F.lit("ma").alias("method"), as_of.alias("issued_at"),
        F.col("ts").alias("target_ts"), F.col("forecast").alias("value"))
