"""Training matrices from several series: the default columns by SQL, and a list of one's own."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from wattline.plans import datasets
from wattline.plans.datasets import OWN, AllPlaces, SeriesInput


def test_matrix_with_series_of_ones_own(spark, sf001, tmp_path):
    power = datasets.power_series(spark, sf001)
    other = power.agg(F.min("sensor_id")).first()[0]
    inputs = [SeriesInput(OWN, {"now": 0, "before": -2}), SeriesInput(other, {"theirs": -3}, {"their_day": "max1d"}),
              SeriesInput("nobody", {"nothing": 1}), SeriesInput(AllPlaces("temperature"), {"warm": 5})]
    got = datasets.multi_series_dataset(spark, sf001, inputs, str(tmp_path / "own")).toPandas()
    theirs = power.where(F.col("sensor_id") == other).toPandas()
    assert got["nothing"].isna().all() and got["theirs"].notna().any()
    hourly = theirs.groupby(theirs.ts.dt.floor("h")).value.mean()
    for r in got.sample(60, random_state=1).itertuples():
        want = hourly.get(r.ts.floor("h") - np.timedelta64(3, "h"), np.nan)
        assert np.isclose(r.theirs, want, equal_nan=True)
        day = theirs[(theirs.ts <= r.ts) & (theirs.ts >= r.ts - np.timedelta64(1, "D"))].value.max()
        assert np.isclose(r.their_day, day, equal_nan=True)
