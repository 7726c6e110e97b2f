"""Phasor streams: archive, node discovery, decimation and rolling aggregates.

Messages arrive in msg_id order.  The archive and node discovery insert only
keys they have not stored yet (the first message wins), so replays are
harmless.  Decimation keeps a per-node message counter in the streaming state
store (``applyInPandasWithState``).  Rolling aggregates are maintained
incrementally: each batch appends its samples and recomputes the aggregates of
the samples whose trailing window the new samples can reach, from the stored
samples, and upserts them -- a late sample corrects the later aggregates it
falls into.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from wattline.operators.ordered import bucketed_rolling
from wattline.operators.tables import keep_max, newest_wins, read_if_exists, read_or_empty, upsert, write_batch
from wattline.plans.phasor import AGGREGATE_SPECS, TIME_BUCKET_S, archive_rows
from wattline.sources.phasor import PHASOR_CHANNELS, parse_messages
from wattline.streaming.common import run_batches

DECIMATED_SCHEMA = ("msg_id long, node_id string, pos long, event_ts timestamp, "
                    "psp_v double, f1 double")


def archive_stream(spark: SparkSession, messages: DataFrame, table: str,
                   checkpoint: str) -> DataFrame:
    """Append each (node, event time) once, from its smallest msg_id.

    A batch reads only the days it touches, to leave out what earlier batches
    stored, and adds the rest in folders of its own.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch.select("msg_id", "topic", "payload", "received_at"))
        rows = archive_rows(parsed).withColumn("day", F.to_date("event_ts"))
        stored = read_if_exists(spark, table)
        if stored is not None:
            days = [r.day for r in parsed.select(F.to_date("event_ts").alias("day")).distinct().collect()]
            earlier = stored.where((F.col("batch") < batch_id) & F.col("day").isin(days))
            rows = rows.join(earlier.select("node_id", "event_ts"), ["node_id", "event_ts"], "left_anti")
        write_batch(rows, table, batch_id)

    run_batches(messages, handle, checkpoint)
    columns = archive_rows(parse_messages(spark.createDataFrame([], messages.schema))).schema
    return read_or_empty(spark, table, columns).select("node_id", "event_ts", *PHASOR_CHANNELS)


def discover_stream(spark: SparkSession, messages: DataFrame, table: str,
                    checkpoint: str) -> DataFrame:
    """Report each node once, when first seen on an ``spm/`` topic."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = (batch.where(F.col("topic").startswith("spm/"))
                .groupBy(F.substring("topic", 5, 1 << 30).alias("node_id"))
                .agg(F.min("received_at").alias("first_seen"),
                     F.min("msg_id").alias("first_msg_id"))
                .withColumn("bucket", F.abs(F.hash("node_id")) % 16))
        upsert(spark, seen, table, "bucket", keep_max(["node_id"], [-F.col("first_msg_id")]))

    run_batches(messages, handle, checkpoint)
    return read_or_empty(spark, table, StructType.fromDDL("node_id string, first_seen timestamp, first_msg_id long"))


def _count_messages(n: int):
    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else 0
        batch = pd.concat(list(pdfs)).sort_values("msg_id")
        pos = seen + pd.RangeIndex(len(batch)).to_numpy()
        state.update((int(seen + len(batch)),))
        keep = pos % n == 0
        out = batch.loc[keep, ["msg_id", "node_id", "event_ts", "psp_v", "f1"]].copy()
        out.insert(2, "pos", pos[keep])
        yield out
    return step


def decimated_stream(messages: DataFrame, n: int = 50) -> DataFrame:
    """Every n-th valid message per node; the counter lives in the state store."""
    rows = parse_messages(messages).select("msg_id", "node_id", "event_ts", "psp_v", "f1")
    return rows.groupBy("node_id").applyInPandasWithState(
        _count_messages(n), DECIMATED_SCHEMA, "seen long", "append",
        GroupStateTimeout.NoTimeout)


def decimate_stream(spark: SparkSession, messages: DataFrame, table: str, checkpoint: str,
                    n: int = 50) -> DataFrame:
    """Run the decimating stream into a Parquet table (exactly-once file sink)."""
    query = (decimated_stream(messages, n).writeStream.format("parquet")
             .option("path", table).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_or_empty(spark, table, StructType.fromDDL(DECIMATED_SCHEMA))


def aggregate_stream(spark: SparkSession, messages: DataFrame, table: str, checkpoint: str,
                     unit: int = 50) -> DataFrame:
    """Rolling statistics over the decimated stream, maintained incrementally."""
    samples_table = table.rstrip("/") + "_samples"
    widest = max(size for *_, size in AGGREGATE_SPECS)
    reach = F.expr(f"INTERVAL {int(widest)} SECONDS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = (batch.where(F.col("psp_v").isNotNull())
               .select("node_id", "event_ts", "msg_id", "psp_v", "f1")
               .withColumn("day", F.to_date("event_ts")))
        new = upsert(spark, new, samples_table, "day", keep_max(["msg_id"], [F.col("msg_id")]))
        if new.isEmpty():
            return          # a batch may hold no kept message, the first one too
        spans = new.groupBy("node_id").agg(F.min("event_ts").alias("lo"),
                                           F.max("event_ts").alias("hi"))
        stored = spark.read.parquet(samples_table)
        context = stored.join(F.broadcast(spans), "node_id").where(
            (F.col("event_ts") >= F.col("lo") - reach) & (F.col("event_ts") <= F.col("hi") + reach))
        rolled = bucketed_rolling(context.select("node_id", "event_ts", "msg_id", "psp_v", "f1"),
                                  "node_id", "event_ts", AGGREGATE_SPECS, TIME_BUCKET_S)
        touched = rolled.join(F.broadcast(spans), "node_id").where(
            (F.col("event_ts") >= F.col("lo")) & (F.col("event_ts") <= F.col("hi") + reach))
        out = touched.select("node_id", "event_ts", "msg_id",
                             *[n for n, *_ in AGGREGATE_SPECS]).withColumn(
            "day", F.to_date("event_ts"))
        upsert(spark, out, table, "day", newest_wins(["msg_id"]))

    run_batches(decimated_stream(messages, unit), handle, checkpoint)
    columns = ["node_id string", "event_ts timestamp", *[f"{n} double" for n, *_ in AGGREGATE_SPECS]]
    return read_or_empty(spark, table, StructType.fromDDL(", ".join(columns)))
