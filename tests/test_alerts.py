"""Silences by stream: the same rows for any order, split or restart, and corrections on the way."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from wattline.plans import meter
from wattline.streaming import alerts, meter as meter_stream, phasor
from wattline.streaming.common import landing_stream

HOUR = 3600
READING = "node_id string, stamp long"


def land(spark, folder: str, batches: list[list[tuple]], schema: str = READING) -> None:
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_split_and_restart_gives_the_same(spark, tmp_path, seed):
    rng = random.Random(seed)
    rows = [(n, rng.randrange(400) * HOUR // 2) for n in "abc" for _ in range(14)]      # made-up readings
    stamps = {n: sorted({s for m, s in rows if m == n}) for n in "abc"}
    end = max(s for _, s in rows)
    expected = {(n, s, (after or [None])[0]) for n, all_ in stamps.items() for i, s in enumerate(all_)
                for after in [all_[i + 1:]] if (after[0] if after else end) - s > 24 * HOUR}
    rng.shuffle(rows)
    folder, table, checkpoint = (str(tmp_path / x) for x in ("landing", "silences", "checkpoint"))
    for part in (rows[:20], rows[20:]):          # the second run resumes where the first one stopped
        land(spark, folder, [part[:7], part[7:9], part[9:]])
        stream = landing_stream(spark, folder, spark.read.parquet(folder).schema)
        out = alerts.watch_silences(spark, stream, table, checkpoint)
    unix = [F.unix_seconds(c) for c in ("last_seen", "resumed_at")]
    assert {tuple(r) for r in out.select("node_id", *unix).collect()} == expected
    assert alerts.watch_silences(spark, stream, table, checkpoint).count() == len(expected)      # nothing new to read


def test_late_readings_correct_alerts(spark, tmp_path):
    folder, table = str(tmp_path / "landing"), str(tmp_path / "silences")
    land(spark, folder, [[("a", 0), ("b", 100 * HOUR)], [("a", 90 * HOUR)], [("a", 20 * HOUR), ("a", 44 * HOUR), ("a", 68 * HOUR)]])
    alerts.watch_silences(spark, landing_stream(spark, folder, spark.read.parquet(folder).schema), table, str(tmp_path / "c"))
    changes = {(r.batch, r.change) for r in spark.read.option("basePath", f"{table}/changes").parquet(f"{table}/changes").collect()}
    assert changes == {(0, "raised"), (1, "resumed"), (2, "withdrawn")}


def test_streams_without_rows_end_well(spark, sf001, tmp_path):
    messages = spark.read.parquet(f"{sf001}/phasor_messages.parquet").orderBy("msg_id")
    bad = messages.limit(3).withColumn("payload", F.lit("{"))          # a first batch without a valid message
    folder = str(tmp_path / "landing")
    bad.coalesce(1).write.parquet(folder)

    def stream():
        return landing_stream(spark, folder, bad.schema)
    assert phasor.archive_stream(spark, stream(), str(tmp_path / "a"), str(tmp_path / "ca")).count() == 0
    messages.limit(400).coalesce(1).write.mode("append").parquet(folder)
    assert phasor.aggregate_stream(spark, stream(), str(tmp_path / "g"), str(tmp_path / "cg")).count() > 0
    readings = spark.read.parquet(f"{sf001}/meter_readings.parquet").limit(0)
    readings.write.parquet(str(tmp_path / "none"))
    catalog = spark.read.parquet(f"{sf001}/channel_catalog.parquet")
    empty = landing_stream(spark, str(tmp_path / "none"), readings.schema)
    assert meter_stream.ingest_stream(spark, empty, meter.registry(spark, sf001), catalog, str(tmp_path / "m"), str(tmp_path / "cm")).count() == 0
