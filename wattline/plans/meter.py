"""Meter ingest jobs and reports over the raw readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.operators.catalog import channels_of
from wattline.operators.ordered import number_rows
from wattline.operators.readings import channel_columns, combine_states, merged_value
from wattline.operators.readings import merge_partial_readings as merge_readings
from wattline.operators.sites import attach_coordinates
from wattline.operators.tables import newest_wins, upsert
from wattline.plans.inputs import MEASUREMENT_COLUMNS, melt_states, meter_rows, meter_rows_from, reading_states, registry
from wattline.session import table_path
from wattline.sources.remote import read_payloads, request_outcomes
from wattline.sources.tables import namespace_of, read_table

TOTAL_CHANNELS = ["f1", "i1", "i2", "i3", "i4", "pc", "pg", "qc", "qg", "v1", "v2", "v3"]


def merge_partial_readings(spark: SparkSession, base: str) -> DataFrame:
    """One row per (node_id, stamp) of the total readings, partial records merged."""
    return merge_readings(read_table(spark, base, "meter_readings"))


def site_registry_build(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Clean the site export, reproject to WGS84 and save the registry."""
    out = table_path(spark, "site_registry", path, namespace_of(base))
    registry(spark, base).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _ingest(spark: SparkSession, base: str, table: str, layout: str, keep_nulls: bool,
            name: str, path: str | None) -> DataFrame:
    out = table_path(spark, name, path, namespace_of(base))
    rows = meter_rows(spark, base, table=table, layout=layout, keep_nulls=keep_nulls)
    return upsert(spark, rows, out, "day", newest_wins(["sensor_id", "ts"])).select(
        *MEASUREMENT_COLUMNS)


def meter_ingest(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Total readings -> long measurement table, upserted on (sensor_id, ts)."""
    return _ingest(spark, base, "meter_readings", "total", False, "measurements", path)


def phase_meter_ingest(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Per-phase readings -> long measurements, one row per channel even when null."""
    return _ingest(spark, base, "phase_readings", "phase", True, "phase_measurements", path)


def fetch_intervals(spark: SparkSession, base: str) -> DataFrame:
    """How each request to the meter service went: tries needed, and the reply that gave data."""
    return request_outcomes(read_table(spark, base, "meter_replies"))


def meter_reply_ingest(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The meter service's replies -> long measurement table.

    Ranges of consecutive requests overlap, so a reading may come in several
    replies: the earliest non-zero value of a channel stays, and later replies
    add what was missing.  Stored readings keep their merge state, so loading
    a reply again, or replies in another order, gives the same table.
    """
    readings = read_payloads(read_table(spark, base, "meter_replies"), TOTAL_CHANNELS)
    rows = meter_rows_from(readings, registry(spark, base), read_table(spark, base, "channel_catalog"), "total")
    out = table_path(spark, "reply_measurements", path, namespace_of(base))
    return upsert(spark, rows, out, "day", combine_states).select(*MEASUREMENT_COLUMNS)


def meter_reload_window(spark: SparkSession, base: str, as_of=None,
                        lookback: dt.timedelta = dt.timedelta(hours=48),
                        first_day=None, last_day=None, path: str | None = None) -> DataFrame:
    """Re-ingest a trailing window (default 48 h) or whole days and upsert them.

    The window is turned into literal bounds on the raw ``stamp`` first (the
    default end is the newest stamp, one small aggregate over that column),
    so the Parquet scan skips row groups outside the window instead of
    reading the whole history.  Only the window's days are rewritten; the
    merge uses every record of a reading whatever its arrival.
    """
    readings = read_table(spark, base, "meter_readings")
    if first_day is not None and last_day is not None:
        lo_s = int(dt.datetime.combine(first_day, dt.time(), dt.timezone.utc).timestamp())
        hi_s = int(dt.datetime.combine(last_day, dt.time(), dt.timezone.utc).timestamp()) + 86400 - 1
    else:
        hi_s = (int(as_of.timestamp()) if as_of is not None
                else readings.agg(F.max("stamp")).first()[0])
        lo_s = hi_s - int(lookback.total_seconds())
    window = readings.where((F.col("stamp") >= lo_s) & (F.col("stamp") <= hi_s))
    rows = meter_rows_from(window, registry(spark, base),
                           read_table(spark, base, "channel_catalog"), "total")
    out = table_path(spark, "measurements", path, namespace_of(base))
    written = upsert(spark, rows, out, "day", newest_wins(["sensor_id", "ts"]))
    return written.select(*MEASUREMENT_COLUMNS)


def readings_time_slice(spark: SparkSession, base: str, as_of=None,
                        lookback: dt.timedelta = dt.timedelta(hours=48),
                        first_day=None, last_day=None) -> DataFrame:
    """Measurements of a trailing window or of whole days; never reads the clock.

    The default end is the newest reading that yields a measurement (a record
    with some channel not null), found from the raw records alone; the
    window then becomes literal ``stamp`` bounds pushed to the Parquet scan.
    """
    readings = read_table(spark, base, "meter_readings")
    if first_day is not None and last_day is not None:
        lo_s = int(dt.datetime.combine(first_day, dt.time(), dt.timezone.utc).timestamp())
        hi_s = int(dt.datetime.combine(last_day, dt.time(), dt.timezone.utc).timestamp()) + 86400 - 1
    else:
        if as_of is not None:
            hi_s = int(as_of.timestamp())
        else:
            measured = F.lit(False)
            for c in TOTAL_CHANNELS:
                measured = measured | F.col(c).isNotNull()
            hi_s = readings.where(measured).agg(F.max("stamp")).first()[0]
        lo_s = hi_s - int(lookback.total_seconds())
    window = readings.where((F.col("stamp") >= lo_s) & (F.col("stamp") <= hi_s))
    rows = meter_rows_from(window, registry(spark, base),
                           read_table(spark, base, "channel_catalog"), "total")
    return rows.select("sensor_id", "ts", "value")


def busiest_street(sites: DataFrame, readings: DataFrame):
    """The street with the most readings (ties: first by name), as a scalar Column."""
    per_node = readings.groupBy("node_id").agg(F.count(F.lit(1)).alias("n"))
    key = F.lower(F.trim(F.col("street")))
    counts = (sites.where(F.col("street").isNotNull()).join(per_node, "node_id")
              .groupBy(key.alias("street")).agg(F.sum("n").alias("n")))
    return counts.orderBy(F.col("n").desc(), "street").limit(1).select("street").scalar()


def select_street_nodes(spark: SparkSession, base: str, street: str | None = None,
                        skip: int = 0) -> DataFrame:
    """Merged readings (pc, v1) of the nodes on one street, skipping its first ``skip`` nodes.

    Without a street, the street whose nodes sent the most readings is taken.
    """
    sites = registry(spark, base)
    raw = read_table(spark, base, "meter_readings")
    wanted = (F.lit(street.strip().lower()) if street is not None
              else busiest_street(sites, raw.select("node_id")))
    nodes = sites.where(F.lower(F.trim(F.col("street"))) == wanted).select("node_id")
    if skip:
        nodes = nodes.orderBy("node_id").offset(skip)
    merged = merge_readings(raw.select("seq", "node_id", "stamp", "pc", "v1"))
    return merged.join(nodes, "node_id", "left_semi").select("node_id", "stamp", "pc", "v1")


def street_hourly_load(spark: SparkSession, base: str) -> DataFrame:
    """Hourly mean and peak consumed power per street (lower-cased)."""
    merged = merge_readings(read_table(spark, base, "meter_readings").select(
        "seq", "node_id", "stamp", "pc")).where(F.col("pc").isNotNull())
    streets = registry(spark, base).select(
        "node_id", F.lower(F.trim(F.col("street"))).alias("street"))
    joined = merged.join(streets, "node_id", "left")
    hour = F.date_trunc("hour", F.timestamp_seconds("stamp"))
    return (joined.groupBy("street", hour.alias("hour"))
            .agg(F.count_distinct("node_id").alias("n_nodes"),
                 F.count(F.lit(1)).alias("n_readings"),
                 F.avg("pc").alias("mean_pc"), F.max("pc").alias("max_pc")))


def reading_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per node and day: rows, repeats, stamps, partial readings, nulls and late rows.

    A record is late when its seq is above the largest seq of the node's
    readings stamped at least 24 h later.  That bound is a suffix maximum over
    the node's distinct stamps, so the per-node window grows with the time
    span, not with the number of records.
    """
    raw = read_table(spark, base, "meter_readings")
    nulls = sum((F.col(c).isNull().cast("int") for c in TOTAL_CHANNELS), F.lit(0))
    records = raw.groupBy("node_id", "seq").agg(
        F.count(F.lit(1)).alias("copies"), F.first("stamp").alias("stamp"),
        F.first(nulls).alias("nulls"))
    # Suffix maximum of seq over stamps >= s + 24 h, as a running maximum in
    # descending stamp order read at probe rows placed at s + 24 h (after
    # the real rows of an equal stamp).  Linear in the node's stamps.
    per_stamp_max = records.groupBy("node_id", "stamp").agg(F.max("seq").alias("max_seq"))
    probes = per_stamp_max.select("node_id", (F.col("stamp") + 86400).alias("at"),
                                  F.lit(None).cast("long").alias("max_seq"),
                                  F.lit(1).alias("probe"), "stamp")
    real = per_stamp_max.select("node_id", F.col("stamp").alias("at"), "max_seq",
                                F.lit(0).alias("probe"), "stamp")
    desc = Window.partitionBy("node_id").orderBy(F.col("at").desc(), "probe").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    bounds = (real.unionByName(probes)
              .withColumn("later_max", F.max("max_seq").over(desc))
              .where("probe = 1").select("node_id", "stamp", "later_max"))
    flagged = records.join(bounds, ["node_id", "stamp"])
    per_stamp = flagged.groupBy("node_id", "stamp").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("seqs"),
        F.sum("nulls").alias("nulls"),
        F.count_if(F.col("seq") > F.col("later_max")).alias("late"))
    day = F.to_date(F.timestamp_seconds("stamp"))
    return (per_stamp.groupBy("node_id", day.alias("day"))
            .agg(F.sum("rows").alias("n_rows"),
                 (F.sum("rows") - F.sum("seqs")).alias("n_repeats"),
                 F.count(F.lit(1)).alias("n_stamps"),
                 F.count_if(F.col("seqs") > 1).alias("n_partial"),
                 F.sum("nulls").cast("long").alias("n_null"),
                 F.sum("late").cast("long").alias("n_late")))


def silent_nodes(spark: SparkSession, base: str, as_of=None,
                 timeout: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Registered nodes with no reading within ``timeout`` before ``as_of``."""
    raw = read_table(spark, base, "meter_readings").select("node_id", "stamp")
    as_of_s = (F.lit(int(as_of.timestamp())) if as_of is not None
               else raw.select(F.max("stamp")).scalar())
    last = (raw.where(F.col("stamp") <= as_of_s).groupBy("node_id")
            .agg(F.max("stamp").alias("last_s")))
    nodes = registry(spark, base).select("node_id", "street")
    joined = nodes.join(last, "node_id", "left")
    silent = F.col("last_s").isNull() | (F.col("last_s") < as_of_s - int(timeout.total_seconds()))
    return joined.where(silent).select(
        "node_id", "street", F.timestamp_seconds("last_s").alias("last_seen"),
        (as_of_s - F.col("last_s")).cast("long").alias("silent_for_s"))


def latest_points(spark: SparkSession, base: str, n: int = 11) -> DataFrame:
    """The ``n`` most recent points of every series (rank 1 is the latest).

    A top-n per key: Spark pushes the rank limit below the window shuffle
    (WindowGroupLimit), so each map task forwards at most ``n`` rows per series.
    """
    rows = meter_rows(spark, base).select("sensor_id", "ts", "value")
    w = Window.partitionBy("sensor_id").orderBy(F.col("ts").desc())
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def common_span(spark: SparkSession, base: str) -> DataFrame:
    """Per series its first and last reading and last whole hour, and per node
    the common start (the latest first reading among its series)."""
    rows = meter_rows(spark, base)
    spans = rows.groupBy("node_id", "sensor_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    w = Window.partitionBy("node_id")
    return spans.select("node_id", "sensor_id", "first_ts", "last_ts",
                        F.date_trunc("hour", "last_ts").alias("last_hour"),
                        F.max("first_ts").over(w).alias("common_start"))


def packet_rows(readings: DataFrame, sites: DataFrame, catalog: DataFrame, size: int) -> DataFrame:
    """Measurement rows of wide readings with the ``packet_no`` of their node's packet.

    Whole merged readings are numbered and sent to their packet; only there
    are they split into channels, with their names and units, so that none
    of this text is shuffled.
    """
    channels = channel_columns(readings)
    known = [r.channel for r in channels_of(catalog, "total").collect()]
    merged = reading_states(readings, channels).select("node_id", "stamp", *[merged_value(c) for c in channels])
    measured = F.coalesce(F.lit(None), *[F.col(c) for c in channels if c in known]).isNotNull()
    numbered = number_rows(attach_coordinates(merged.where(measured), sites), "node_id", ["stamp"], F.floor(F.col("stamp") / 86400))
    packets = (numbered.withColumn("packet_no", F.floor(F.col("pos") / size).cast("long")).drop("pos")
               .repartition("node_id", "packet_no"))
    states = packets.select("node_id", "stamp", "lat", "lng", "packet_no", *[
        state for c in channels for state in (F.lit(None).cast("long").alias(f"{c}__seq"), F.col(c).alias(f"{c}__val"),
                                              F.lit(False).alias(f"{c}__zero"))])
    return melt_states(states, catalog, "total", channels, carried=["packet_no"])


def pack_envelopes(spark: SparkSession, base: str, size: int = 25,
                   path: str | None = None) -> DataFrame:
    """Nest measurements under their node in packets of at most ``size`` readings
    and write one envelope per packet.

    Packets are numbered from the order of the node's readings, so a
    reading never straddles two packets; the nesting is one aggregation keyed
    by (node, packet), which splits a busy node over many keys.
    """
    packed = packet_rows(read_table(spark, base, "meter_readings"), registry(spark, base),
                         read_table(spark, base, "channel_catalog"), size)
    measurement = F.struct(
        F.col("ts").alias("_ts"), F.col("sensor_id").alias("sensorid"),
        F.col("value"),
        F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("timestamp"),
        F.struct(F.col("channel").alias("id"), F.col("channel").alias("name"),
                 F.col("phenomenon"), F.col("unit").alias("UoM")).alias("type"))
    grouped = packed.groupBy("node_id", "packet_no").agg(
        F.count_distinct("ts").alias("n_records"), F.count(F.lit(1)).alias("n_measurements"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.first("lat").alias("lat"), F.first("lng").alias("lng"),
        F.sort_array(F.collect_list(measurement)).alias("ms"))
    ms = F.transform("ms", lambda m: m.dropFields("_ts"))
    node = F.struct(F.col("node_id").alias("id"), F.col("node_id").alias("name"),
                    "lat", "lng", ms.alias("measurements"))
    out = table_path(spark, "meter_envelopes", path, namespace_of(base))
    grouped.select("node_id", "packet_no", "n_records", "n_measurements", "first_ts", "last_ts",
                   F.to_json(F.array(F.struct(node.alias("node")))).alias("envelope")
                   ).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)

