"""Phasor measurement messages: topic ``spm/<node>`` and a JSON payload.

The payload holds the GPS week, second of week and 20 ms report number, then
twelve doubles.  Event time is the GPS epoch plus those fields, without a
leap-second correction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from wattline.functions.time import gps_time

# The twelve channels of a phasor report, in payload order.
PHASOR_CHANNELS = ["v1", "v2", "v3", "psp_v", "th1", "th2", "th3", "psp_th",
                   "f1", "f2", "f3", "f4"]

PAYLOAD_SCHEMA = StructType(
    [StructField(n, LongType()) for n in ("week_id", "sec_id", "report_n")]
    + [StructField(c, DoubleType()) for c in PHASOR_CHANNELS])

TOPIC_PREFIX = "spm/"


def node_of_topic(topic) -> F.Column:
    return F.regexp_replace(topic, "^spm/", "")


def with_payload(messages: DataFrame) -> DataFrame:
    """Add the parsed payload struct ``p`` and ``valid`` (the time fields parsed)."""
    p = F.from_json("payload", PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})
    parsed = messages.withColumn("p", p)
    valid = (F.col("p.week_id").isNotNull() & F.col("p.sec_id").isNotNull()
             & F.col("p.report_n").isNotNull())
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Typed rows of the valid messages; redeliveries keep their own rows.

    Works on batch and streaming frames alike (it is a projection and filter).
    """
    parsed = with_payload(messages).where("valid")
    return parsed.select(
        "msg_id", node_of_topic(F.col("topic")).alias("node_id"),
        gps_time(F.col("p.week_id"), F.col("p.sec_id"), F.col("p.report_n")).alias("event_ts"),
        "received_at", *[F.col(f"p.{c}").alias(c) for c in PHASOR_CHANNELS])
