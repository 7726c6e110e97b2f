"""Silences of meter nodes, kept right while readings come in late and out of order.

A node's readings are remembered as runs: spans of time in which no two neighbouring readings lie more
than the timeout apart.  The gaps between runs are the silences.  A late reading lengthens a run, joins
two of them or starts one of its own, and thereby shortens, withdraws or splits a silence.  Runs are
few however often a node reports, and folding readings into them gives the same runs in any order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.operators.tables import read_if_exists
from wattline.streaming.common import run_batches

DAY = dt.timedelta(hours=24)
RUNS = "node_id string, start long, end long"
SILENCE = ["node_id", "last_seen", "alert_at", "resumed_at"]


def fold_runs(readings: DataFrame, runs: DataFrame | None, timeout_s: int) -> DataFrame:
    """Runs (node_id, start, end) of the readings (node_id, stamp) together with earlier runs.

    Readings are first reduced to the span they cover in each interval of the
    timeout's length, on the map side; the window sees one row per interval.
    """
    spans = (readings.groupBy("node_id", F.floor(F.col("stamp") / timeout_s).alias("_interval"))
             .agg(F.min("stamp").alias("start"), F.max("stamp").alias("end")).drop("_interval"))
    spans = spans if runs is None else spans.unionByName(runs.select("node_id", "start", "end"))
    ordered = Window.partitionBy("node_id").orderBy("start", "end")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before.isNull() | (F.col("start") - before > timeout_s), 1).otherwise(0)
    return (spans.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(ordered.rowsBetween(
        Window.unboundedPreceding, 0)))
        .groupBy("node_id", "_run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_run"))


def silences(runs: DataFrame, timeout_s: int) -> DataFrame:
    """One row per silence; ``resumed_at`` is null while it lasts.

    Time has come as far as the newest reading of any node.
    """
    following = F.lead("start").over(Window.partitionBy("node_id").orderBy("start"))
    gaps = runs.withColumn("_next", following)
    now = runs.select(F.max("end")).scalar()
    return gaps.where(F.col("_next").isNotNull() | (now - F.col("end") > timeout_s)).select(
        "node_id", F.timestamp_seconds("end").alias("last_seen"),
        F.timestamp_seconds(F.col("end") + timeout_s).alias("alert_at"),
        F.timestamp_seconds("_next").alias("resumed_at"))


def alert_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """What a batch changed: alerts 'raised', 'withdrawn', or with another end ('resumed')."""
    old = before.select("node_id", "last_seen", F.col("resumed_at").alias("_was"), F.lit(True).alias("_old"))
    both = now.withColumn("_new", F.lit(True)).join(old, ["node_id", "last_seen"], "full")
    change = (F.when(F.col("_old").isNull(), "raised").when(F.col("_new").isNull(), "withdrawn")
              .when(~F.col("resumed_at").eqNullSafe(F.col("_was")), "resumed"))
    return both.withColumn("change", change).where("change is not null").select(*SILENCE, "change")


def _stored_runs(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """The runs as they stood after ``batch_id``; two folders take turns, so a failed write loses nothing."""
    stored = read_if_exists(spark, f"{table}/runs-{batch_id % 2}")
    return None if stored is None else stored.where(F.col("batch") == batch_id)


def watch_silences(spark: SparkSession, readings: DataFrame, table: str, checkpoint: str,
                   timeout: dt.timedelta = DAY) -> DataFrame:
    """Follow a stream of readings (node_id, stamp in epoch seconds) and return all silences.

    Each micro-batch folds its readings into the stored runs and writes the
    alerts it changed to ``<table>/changes/batch=<n>``, for whoever passes them
    on.  A batch that is run again replaces its own output; a restart goes on
    from the last finished batch.
    """
    timeout_s = int(timeout.total_seconds())
    nothing = spark.createDataFrame([], RUNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = _stored_runs(spark, table, batch_id - 1)
        runs = fold_runs(batch.select("node_id", "stamp"), stored, timeout_s)
        path = f"{table}/runs-{batch_id % 2}"
        runs.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(path)
        runs = spark.read.parquet(path)
        changes = alert_changes(silences(nothing if stored is None else stored, timeout_s), silences(runs, timeout_s))
        changes.write.mode("overwrite").parquet(f"{table}/changes/batch={batch_id}")

    run_batches(readings, handle, checkpoint)
    folders = [t for t in (read_if_exists(spark, f"{table}/runs-{i}") for i in (0, 1)) if t is not None]
    if not folders:
        return silences(nothing, timeout_s)
    latest = max(t.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0] for t in folders)
    return silences(_stored_runs(spark, table, latest) if latest >= 0 else nothing, timeout_s)
