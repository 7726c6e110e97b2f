"""Replaying stored tables through the streams.

A stored table is landed in a fresh folder range by range in order of arrival
(seq or msg_id).  After each range the stream catches up with it in one
micro-batch and stops, then goes on from its checkpoint with the next, as it
would follow a live landing zone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.tables import read_or_empty
from wattline.plans.inputs import registry
from wattline.session import shared_dir
from wattline.sources.tables import read_table
from wattline.streaming import alerts
from wattline.streaming import features as phasor_features
from wattline.streaming import meter as meter_stream
from wattline.streaming import phasor as phasor_stream
from wattline.streaming.common import landing_stream

PIECES = 5
BATCH_ROWS = 5_000_000


def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/stream-runs/{name}-{uuid.uuid4().hex[:12]}"


def arrival_ranges(df: DataFrame, order: str, pieces: int = PIECES) -> list[Column]:
    """Conditions that cut the table into successive ranges of ``order`` with about as many rows each.

    There are ``pieces`` of them, or more when a range would hold over ``BATCH_ROWS``
    rows.  Gaps between the values of ``order`` make no difference.
    """
    pieces = max(pieces, -(-df.count() // BATCH_ROWS))
    shares = [i / pieces for i in range(1, pieces)]
    cuts = df.select(F.percentile_approx(order, shares, 100 * pieces)).first()[0] if shares else []
    bounds = [None, *sorted(set(cuts or [])), None]
    after = [F.lit(True) if lo is None else F.col(order) > lo for lo in bounds[:-1]]
    upto = [F.lit(True) if hi is None else F.col(order) <= hi for hi in bounds[1:]]
    return [a & b for a, b in zip(after, upto)]


def replay(spark: SparkSession, sf_dir: str, table: str, order: str, run: str,
           follow: Callable[[DataFrame], DataFrame], pieces: int = PIECES) -> DataFrame:
    """Land the table range by range and let ``follow`` run its stream after each; returns its last result.

    A range lies in many files, so that all tasks write it and read it together.
    """
    df = read_table(spark, sf_dir, table)
    for within in arrival_ranges(df, order, pieces):
        df.where(within).repartition(spark.sparkContext.defaultParallelism).write.mode("append").parquet(f"{run}/landing")
        result = follow(landing_stream(spark, f"{run}/landing", df.schema, max_files=None))
    return result


def meter_ingest_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The measurement table from readings that arrive in batches, written once all have come."""
    run = _run_dir(spark, "meter_ingest_stream")
    sites, catalog = registry(spark, sf_dir), read_table(spark, sf_dir, "channel_catalog")
    rows = replay(spark, sf_dir, "meter_readings", "seq", run, lambda readings: meter_stream.ingest_stream(
        spark, readings, sites, catalog, f"{run}/states", f"{run}/checkpoint"))
    rows.write.parquet(f"{run}/measurements")
    return read_or_empty(spark, f"{run}/measurements", rows.schema)


def silent_node_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silences of more than a day of every node, from readings that arrive in batches."""
    run = _run_dir(spark, "silent_node_alerts")
    return replay(spark, sf_dir, "meter_readings", "seq", run, lambda readings: alerts.watch_silences(
        spark, readings.select("node_id", "stamp"), f"{run}/silences", f"{run}/checkpoint"))


def _replay_phasor(spark: SparkSession, sf_dir: str, name: str, stream: Callable[..., DataFrame],
                   pieces: int = PIECES) -> DataFrame:
    run = _run_dir(spark, name)
    return replay(spark, sf_dir, "phasor_messages", "msg_id", run,
                  lambda messages: stream(spark, messages, f"{run}/table", f"{run}/checkpoint"), pieces)


def phasor_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _replay_phasor(spark, sf_dir, "phasor_archive", phasor_stream.archive_stream)


def stream_decimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _replay_phasor(spark, sf_dir, "stream_decimate", phasor_stream.decimate_stream)


def stream_aggregates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _replay_phasor(spark, sf_dir, "stream_aggregates", phasor_stream.aggregate_stream)


def discover_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _replay_phasor(spark, sf_dir, "discover_nodes", phasor_stream.discover_stream)


def stream_features(spark: SparkSession, sf_dir: str, pieces: int = PIECES) -> DataFrame:
    return _replay_phasor(spark, sf_dir, "stream_features", phasor_features.feature_stream, pieces)
