"""Day-ahead regression: honest about time, better than a constant, and stored beside the baseline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wattline.plans import baseline, datasets, load_regression


@pytest.fixture(scope="module")
def matrix(spark, sf001, tmp_path_factory):
    return datasets.multi_series_dataset(spark, sf001, path=str(tmp_path_factory.mktemp("matrix")))


def test_backtest_uses_no_later_labels(spark, matrix, tmp_path):
    split = load_regression.split_rows(matrix)
    first = split.where("split = 'test'").groupBy("sensor_id").agg(F.min("ts").alias("start"))
    later = F.col("ts") + F.expr("INTERVAL 24 HOURS") > F.col("start")
    changed = matrix.join(first, "sensor_id", "left").withColumn(
        "label", F.when(later & F.col("label").isNotNull(), F.lit(-1e6)).otherwise(F.col("label"))).drop("start")

    def tested(rows, name):
        out = load_regression.forecasts(rows, str(tmp_path / name)).toPandas()
        assert out.value.notna().all()
        parts = {s: g.set_index(["sensor_id", "ts"]).value.sort_index() for s, g in out.groupby("split")}
        return parts["test"], parts["future"]
    (test, future), (test_again, future_again) = tested(matrix, "a"), tested(changed, "b")
    assert len(test) and test.equals(test_again)
    assert not future.equals(future_again)


def test_forecasts_beat_the_median_and_are_stored(spark, sf001, tmp_path):
    path = str(tmp_path / "forecasts")
    stored = baseline.day_ahead_baseline(spark, sf001, path=path).count()
    out = load_regression.day_ahead_regression(spark, sf001, path).toPandas()
    table = spark.read.parquet(path)
    assert {r.method: r["count"] for r in table.groupBy("method").count().collect()} == {
        "ma": stored, "lr": int((out.split == "future").sum())}
    better = []
    for _, g in out[out.split == "test"].groupby("sensor_id"):
        if len(g) >= 200:
            constant = (g.actual - g.actual.median()).abs().median()      # even a median that knows the test rows
            better.append((g.actual - g.value).abs().median() < constant)
    assert better and all(better)


def test_sensor_with_nothing_to_learn_from_repeats_its_day(spark, tmp_path):
    columns = {"sensor_id": "string", "ts": "timestamp", "label": "double", **dict.fromkeys(load_regression.LOADS, "double"),
               "hour": "int", "dow24": "int", "hol24": "int", **dict.fromkeys(load_regression.WEATHER, "double")}
    schema = ", ".join(f"{n} {t}" for n, t in columns.items())
    row = spark.range(1).select(*[F.lit(v).cast(t).alias(n) for (n, t), v in zip(columns.items(), [
        "s", "2026-03-09 10:00:00", None, 4.5, *[None] * 9, 10, 1, 0, None, None, None])])
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}".replace("bigint", "long") for f in row.schema) == schema
    out = load_regression.forecasts(row, str(tmp_path / "models")).collect()
    assert [(r.split, r.actual, r.value) for r in out] == [("future", None, 4.5)]
