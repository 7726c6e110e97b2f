"""Day-ahead load forecasts of all sensors by ridge regression on load, weather and calendar.

The models predict how far a load will be from the load 24 hours before it, so a sensor with nothing
to learn from repeats its last day.  Fitting needs only sums of products of the features: every task
adds up its own rows for each sensor, the sums are merged by sensor, and each sensor's small system of
equations is solved.  No sensor's rows are gathered in one place.

The backtest is honest about time: its model learns only from rows whose target had been measured
when the first test row was due, and so do the limits that keep spikes out of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.ordered import number_rows
from wattline.operators.tables import newest_wins, upsert
from wattline.plans.datasets import multi_series_dataset
from wattline.plans.regression import SPLIT_BUCKET_S
from wattline.session import table_path
from wattline.sources.tables import namespace_of

TRAIN_SHARE = 0.75
SPIKE_TAILS = [0.02, 0.5, 0.98]      # quantiles of a sensor's known loads: values beyond the outer two are cut
RIDGE = 3.0                          # in rows of one unit of each feature
LOADS = ["v0", "v24", "v48", "v168", "ma6h", "ma1d", "ma1w", "ma1m", "min1d", "max1d"]
#: Rough centre and spread of the weather columns, which are null where no forecast was fetched.
WEATHER = {"temperature24": (12.0, 10.0), "humidity24": (0.6, 0.3), "cloud24": (0.5, 0.4)}
SUMS = "sensor_id string, known boolean, sums array<double>"
MODEL = "sensor_id string, split string, rows_seen long, weights array<double>"


def split_rows(matrix: DataFrame) -> DataFrame:
    """Add ``split`` and ``known``: whether a row's target was measured by the sensor's first test row.

    Of a sensor's labelled rows in time order, those after the first three
    quarters are 'test', the others 'train'; rows without a label are 'future'.
    """
    labelled = number_rows(matrix.where("label is not null"), "sensor_id", ["ts"],
                           F.floor(F.unix_seconds("ts") / SPLIT_BUCKET_S), "_i")
    sizes = labelled.groupBy("sensor_id").agg(F.bround(F.count(F.lit(1)) * TRAIN_SHARE, 0).alias("_cut"))
    first = (labelled.join(sizes, "sensor_id").groupBy("sensor_id")
             .agg(F.min(F.when(F.col("_i") >= F.col("_cut"), F.col("ts"))).alias("_test")))
    split = (F.when(F.col("label").isNull(), "future").when(F.col("ts") >= F.col("_test"), "test").otherwise("train"))
    known = F.col("label").isNotNull() & (F.col("_test").isNull() | (target_time() <= F.col("_test")))
    return matrix.join(first, "sensor_id", "left").withColumns({"split": split, "known": known}).drop("_test")


def target_time() -> Column:
    return F.col("ts") + F.expr("INTERVAL 24 HOURS")


def with_features(rows: DataFrame) -> DataFrame:
    """Add ``x`` (features), ``y`` (the target in the model's units), ``base`` and ``unit``.

    Loads are cut to the sensor's usual range and measured in it; a missing one counts as the current load.
    """
    usual = rows.where("known").groupBy("sensor_id").agg(F.percentile_approx("label", SPIKE_TAILS).alias("_usual"))
    low, middle, high = (F.col("_usual")[i] for i in range(3))
    unit = F.coalesce(F.when(high > low, high - low), F.lit(1.0))

    def cut(load: Column) -> Column:
        return F.when(low.isNull(), load).otherwise(F.least(F.greatest(load, low), high))

    now = cut(F.col("v0"))
    loads = [(cut(F.coalesce(c, "v0")) - F.coalesce(middle, now)) / unit for c in LOADS]
    turn = 2 * np.pi * F.col("hour") / 24
    clock = [f(turn * k) for k in (1, 2, 3) for f in (F.sin, F.cos)]
    days = [(F.col("dow24") == d).cast("double") for d in range(6)]
    weather = [F.coalesce((F.col(c) - centre) / spread, F.lit(0.0)) for c, (centre, spread) in WEATHER.items()]
    x = F.array(F.lit(1.0), *loads, *clock, *days, F.col("hol24").cast("double"), *weather)
    return rows.join(usual, "sensor_id", "left").withColumns(
        {"x": x, "y": (cut(F.col("label")) - now) / unit, "base": now, "unit": unit}).drop("_usual")


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of features and target, per sensor met in a batch."""
    for batch in batches:
        if not len(batch):
            continue
        rows = np.column_stack([_vectors(batch["x"]), batch["y"].to_numpy()])
        keys = [f"{int(k)}{s}" for k, s in zip(batch["known"].to_pylist(), batch["sensor_id"].to_pylist())]
        names, place = np.unique(keys, return_inverse=True)
        sums = [(part := rows[place == i]).T @ part for i in range(len(names))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([n[1:] for n in names.tolist()]), pa.array([n[0] == "1" for n in names.tolist()]),
             pa.array([s.ravel() for s in sums], pa.list_(pa.float64()))], ["sensor_id", "known", "sums"])


def _solve(table: pa.Table) -> pa.Table:
    """The sensor's two models: from what the backtest may know, and from all its labelled rows."""
    sums = _vectors(table["sums"].combine_chunks())
    size = int(np.sqrt(sums.shape[1]))
    known = table["known"].to_numpy()
    weights, seen = [], []
    for chosen in (known, np.ones(len(known), bool)):
        total = sums[chosen].sum(0).reshape(size, size)
        weights.append(np.linalg.solve(total[:-1, :-1] + RIDGE * np.eye(size - 1), total[:-1, -1]))
        seen.append(round(total[0, 0]))          # the first feature is always 1
    return pa.table({"sensor_id": pa.array([table["sensor_id"][0].as_py()] * 2), "split": ["test", "future"],
                     "rows_seen": pa.array(seen, pa.int64()), "weights": pa.array(weights, pa.list_(pa.float64()))})


def fit_models(rows: DataFrame) -> DataFrame:
    """(sensor_id, split, rows_seen, weights) from rows with features."""
    sums = rows.where("label is not null").select("sensor_id", "known", "x", "y").mapInArrow(_add_rows, SUMS)
    return sums.groupBy("sensor_id").applyInArrow(_solve, MODEL)


def forecasts(matrix: DataFrame, models_path: str) -> DataFrame:
    """Backtest and future forecasts of every sensor; the fitted models are written to ``models_path``."""
    rows = with_features(split_rows(matrix)).checkpoint(eager=True)
    fit_models(rows).write.mode("overwrite").parquet(models_path)
    models = matrix.sparkSession.read.parquet(models_path).drop("rows_seen")
    step = F.aggregate(F.zip_with("x", "weights", lambda a, b: a * b), F.lit(0.0), lambda total, part: total + part)
    return (rows.where("split != 'train'").join(models, ["sensor_id", "split"], "left")
            .select("sensor_id", "split", "ts", target_time().alias("target_ts"), F.col("label").alias("actual"),
                    (F.col("base") + F.coalesce(step, F.lit(0.0)) * F.col("unit")).alias("value")))


def day_ahead_regression(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Forecast every power sensor a day ahead, with a backtest on its last quarter.

    Future forecasts are upserted into the forecast table as method 'lr',
    beside the week-ago baseline; they are issued at the row's own time.
    """
    ns = namespace_of(base)
    out = forecasts(multi_series_dataset(spark, base), table_path(spark, "load_models", None, ns)).checkpoint(eager=True)
    future = out.where("split = 'future'").select(
        "sensor_id", F.lit("lr").alias("method"), F.col("ts").alias("issued_at"), "target_ts", "value",
        F.to_date("target_ts").alias("day"))
    upsert(spark, future, table_path(spark, "forecasts", path, ns), "day", newest_wins(["sensor_id", "method", "target_ts"]))
    return out
