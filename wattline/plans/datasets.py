"""Training matrices put together from several series, each with its own time offsets.

A matrix is described by a list of ``SeriesInput``.  The sensor's own columns come from its hourly
grid and readings; every other series is reduced to hourly means, and each of its columns is a join
on the hour shifted by the column's offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.plans.inputs import power_series
from wattline.plans.regression import GRID_AGGREGATES, GRID_VALUES, MATRIX_COLUMNS, aggregates_at, day_ahead_matrix
from wattline.plans.union import union_feeds
from wattline.plans.weather import weather_measurements
from wattline.session import table_path
from wattline.sources.tables import namespace_of, read_table

OWN = ""


@dataclass(frozen=True)
class AllPlaces:
    """A property of the hourly weather provider, as the mean over all of its places."""
    property: str


@dataclass(frozen=True)
class SeriesInput:
    """What a matrix takes from one series: the sensor's own (``OWN``), a sensor_id, or weather of all places.

    ``values`` maps column names to hours from the slot, negative for the past; ``aggregates`` maps
    them to named trailing aggregates, which look back from the slot.
    """
    series: str | AllPlaces = OWN
    values: Mapping[str, int] = field(default_factory=dict)
    aggregates: Mapping[str, str] = field(default_factory=dict)


DAY_AHEAD = (
    SeriesInput(OWN, GRID_VALUES, GRID_AGGREGATES),
    SeriesInput(AllPlaces("temperature"), {"temperature24": 24}),
    SeriesInput(AllPlaces("humidity"), {"humidity24": 24}),
    SeriesInput(AllPlaces("cloudCover"), {"cloud24": 24}),
)


def _names(inputs: Sequence[SeriesInput], kind: str) -> dict:
    return reduce(lambda a, b: a | dict(getattr(b, kind)), inputs, {})


def _other_readings(spark: SparkSession, base: str, inputs: Sequence[SeriesInput]) -> DataFrame:
    """(input, ts, value) of every listed series but the sensor's own; only the feeds that are needed are read."""
    parts = []
    listed = {n: i.series for n, i in enumerate(inputs) if isinstance(i.series, str)}
    if listed:
        number = F.explode(F.filter(F.array(*map(F.lit, listed)), lambda n: F.element_at(
            F.create_map(*[F.lit(x) for pair in listed.items() for x in pair]), n) == F.col("sensor_id")))
        rows = union_feeds(spark, base).where(F.col("sensor_id").isin(*set(listed.values())))
        parts.append(rows.select(number.alias("input"), "ts", "value"))
    places = {i.series.property: n for n, i in enumerate(inputs) if isinstance(i.series, AllPlaces)}
    if places:
        number = F.element_at(F.create_map(*[F.lit(x) for pair in places.items() for x in pair]), F.col("property"))
        rows = weather_measurements(spark, base).where((F.col("provider") == "FIO") & F.col("property").isin(*places))
        parts.append(rows.select(number.alias("input"), "ts", "value"))
    return reduce(DataFrame.unionByName, parts)


def _hourly_columns(readings: DataFrame, inputs: Sequence[SeriesInput]) -> DataFrame:
    """One row per hour with every shifted column that has a value for it."""
    hourly = readings.groupBy("input", F.date_trunc("hour", "ts").alias("hour_ts")).agg(F.avg("value").alias("value"))
    wanted = [F.when(F.col("input") == n, F.array(*[
        F.struct(F.lit(column).alias("column"), F.lit(hours).alias("hours")) for column, hours in one.values.items()]))
        for n, one in enumerate(inputs) if one.values]
    shifted = hourly.select("hour_ts", "value", F.explode(F.coalesce(*wanted)).alias("_at"))
    at = F.timestamp_seconds(F.unix_seconds("hour_ts") - F.col("_at.hours") * 3600)
    return (shifted.groupBy(at.alias("_hour")).pivot("_at.column", list(_names(inputs, "values")))
            .agg(F.first("value")))


def series_matrix(spark: SparkSession, base: str, series: DataFrame,
                  inputs: Sequence[SeriesInput] = DAY_AHEAD) -> DataFrame:
    """The matrix of every series in ``series`` (sensor_id, ts, value), with the columns of ``inputs``.

    Calendar columns (``dow24``, ``hol24``, ``hour``) are always there.  Rows
    need the sensor's own past; whatever another series lacks is null.
    """
    own = [i for i in inputs if i.series == OWN]
    others = [i for i in inputs if i.series != OWN]
    matrix = day_ahead_matrix(series, read_table(spark, base, "holiday_dates"), _names(own, "values"),
                              _names(own, "aggregates"))
    if not others:
        return matrix
    readings = _other_readings(spark, base, others)
    if _names(others, "values"):
        hour: Column = F.date_trunc("hour", "ts")
        matrix = matrix.withColumn("_hour", hour).join(_hourly_columns(readings, others), "_hour", "left").drop("_hour")
    slots = None
    for n, one in enumerate(others):
        if one.aggregates:
            slots = matrix.select("ts").distinct() if slots is None else slots
            rows = readings.where(F.col("input") == n).select(F.lit("").alias("sensor_id"), "ts", "value")
            found = aggregates_at(rows, slots.withColumn("sensor_id", F.lit("")), one.aggregates).drop("sensor_id")
            matrix = matrix.join(found, "ts", "left")
    return matrix


def multi_series_dataset(spark: SparkSession, base: str, inputs: Sequence[SeriesInput] = DAY_AHEAD,
                         path: str | None = None) -> DataFrame:
    """The day-ahead matrix of every power sensor with load, weather and calendar, saved as a dataset."""
    out = table_path(spark, "multi_series_dataset", path, namespace_of(base))
    series_matrix(spark, base, power_series(spark, base), inputs).write.mode("overwrite").parquet(out)
    own = [c for c in MATRIX_COLUMNS if c != "ts"]
    written = spark.read.parquet(out)
    first = ["sensor_id", "ts", *[c for c in own if c in written.columns]]
    return written.select(*first, *[c for c in written.columns if c not in first])
