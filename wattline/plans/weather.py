"""Weather jobs: parsing fetches, measurement upserts, crawl control and the star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.ordered import number_rows
from wattline.operators.tables import keep_max, max_per_key, read_if_exists, upsert
from wattline.session import table_path
from wattline.sources.tables import namespace_of, read_table
from wattline.sources.weather import (FLAT_COLUMNS, fetch_ok, fetches_of_type, flatten_current,
                                      flatten_grouped, flatten_hourly, node_coordinates)

INGEST_COLUMNS = ["provider", "node_name", "property", "sensor_id", "ts", "value",
                  "phenomenon", "unit", "fetch_id"]
TYPE_OF = {"FIO": "hourly_forecast", "WWO": "current_conditions", "OWM": "grouped_current"}


def _inputs(spark: SparkSession, base: str):
    return (read_table(spark, base, "weather_fetches"), read_table(spark, base, "weather_sources"),
            read_table(spark, base, "source_types"))


def flatten_hourly_weather(spark: SparkSession, base: str) -> DataFrame:
    f, s, t = _inputs(spark, base)
    return flatten_hourly(fetches_of_type(f, s, t, "hourly_forecast"))


def flatten_current_weather(spark: SparkSession, base: str) -> DataFrame:
    f, s, t = _inputs(spark, base)
    return flatten_current(fetches_of_type(f, s, t, "current_conditions"))


def flatten_grouped_weather(spark: SparkSession, base: str, shift_s: int = 0) -> DataFrame:
    f, s, t = _inputs(spark, base)
    return flatten_grouped(fetches_of_type(f, s, t, "grouped_current"), shift_s)


def all_weather_rows(spark: SparkSession, base: str, shift_s: int = 0) -> DataFrame:
    return (flatten_hourly_weather(spark, base)
            .unionByName(flatten_current_weather(spark, base))
            .unionByName(flatten_grouped_weather(spark, base, shift_s)))


def _winner_order():
    """FIO: latest fetch wins; WWO and OWM: earliest fetch wins (ties by fetch id)."""
    fio = F.col("provider") == "FIO"
    t = F.unix_micros("fetched_at")
    return [F.when(fio, t).otherwise(-t), F.when(fio, F.col("fetch_id")).otherwise(-F.col("fetch_id"))]


def _with_types(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    types = F.broadcast(catalog.select(F.col("layout").alias("provider"),
                                       F.col("channel").alias("property"), "phenomenon", "unit")
                        .dropDuplicates(["provider", "property"]))
    return rows.join(types, ["provider", "property"], "left")


def weather_measurements(spark: SparkSession, base: str) -> DataFrame:
    """One row per (sensor_id, ts) over all providers, with the provider's write rule."""
    rows = all_weather_rows(spark, base)
    best = max_per_key(rows, ["sensor_id", "ts"], _winner_order())
    return _with_types(best, read_table(spark, base, "channel_catalog"))


def crawl_status(fetches: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source: 'place=ok;' summary of each place's latest fetch, last attempt and success."""
    ok = fetch_ok(F.col("body"), F.col("http_status"))
    marked = fetches.select("source_id", "place", "fetch_id", "fetched_at", ok.alias("ok"))
    latest = max_per_key(marked.select("source_id", "place", "fetch_id", "fetched_at", "ok"),
                         ["source_id", "place"], [F.col("fetched_at"), F.col("fetch_id")])
    item = F.concat(F.col("place"), F.lit("="), F.when(F.col("ok"), "ok").otherwise("error"),
                    F.lit(";"))
    # Byte order of place text: compare the UTF-8 bytes.
    summary = latest.groupBy("source_id").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct(F.encode("place", "UTF-8").alias("k"),
                                             item.alias("v")))), lambda x: x["v"]), "").alias("summary"))
    times = marked.groupBy("source_id").agg(
        F.max("fetched_at").alias("last_attempt"),
        F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("last_success"))
    return (sources.select(F.col("id").alias("source_id"))
            .join(summary, "source_id", "left").join(times, "source_id", "left")
            .select("source_id", F.coalesce("summary", F.lit("")).alias("summary"),
                    "last_attempt", "last_success"))


def weather_crawl_status(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Crawl status per source, also written back as the updated control table."""
    f, s, _ = _inputs(spark, base)
    status = crawl_status(f, s).checkpoint(eager=True)
    control = s.join(status.withColumnRenamed("source_id", "id"), "id", "left").select(
        "id", "so_typeid", "so_parameters",
        F.coalesce("last_attempt", "so_lastcrawl").alias("so_lastcrawl"),
        F.coalesce("last_success", "so_successcrawl").alias("so_successcrawl"),
        F.when(F.col("summary") != "", F.col("summary")).otherwise(F.col("so_status")).alias(
            "so_status"))
    control.write.mode("overwrite").parquet(
        table_path(spark, "weather_sources", path, namespace_of(base)))
    return status


def weather_ingest(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Parse every fetch, store one row per (sensor, time) and record crawl status.

    FIO rows are upserted (latest fetch wins); WWO and OWM rows only insert
    keys not yet stored (first fetch wins).  Both rules are the same
    ``keep_max`` resolver with a provider-dependent order, so reruns and
    replays change nothing.
    """
    ns = namespace_of(base)
    rows = all_weather_rows(spark, base)
    best = max_per_key(rows, ["sensor_id", "ts"], _winner_order())
    typed = _with_types(best, read_table(spark, base, "channel_catalog"))
    stored = typed.withColumn("day", F.to_date("ts"))
    written = upsert(spark, stored, table_path(spark, "weather_measurements", path, ns), "day",
                     keep_max(["sensor_id", "ts"], _winner_order()))
    weather_crawl_status(spark, base)
    return written.select(*INGEST_COLUMNS)


def weather_hourly_context(spark: SparkSession, base: str) -> DataFrame:
    """Hourly temperature, humidity and cloud cover per FIO place."""
    rows = weather_measurements(spark, base).where(F.col("provider") == "FIO")
    wanted = rows.where(F.col("property").isin("temperature", "humidity", "cloudCover"))
    return (wanted.groupBy("node_name", "ts").pivot("property", ["temperature", "humidity",
                                                                 "cloudCover"])
            .agg(F.first("value")).withColumnRenamed("cloudCover", "cloud_cover"))


def expand_place_rows(sources: DataFrame, types: DataFrame) -> DataFrame:
    typed = sources.join(F.broadcast(types), sources.so_typeid == types.id).select(
        sources.id.alias("source_id"), "st_name", "so_parameters")
    items = typed.select("source_id", "st_name",
                         F.posexplode(F.split("so_parameters", ";")).alias("pos", "item"))
    hourly = F.col("st_name") == "hourly_forecast"
    kept = items.where(~hourly | (F.trim("item") != ""))

    def part(i: int):
        return F.split_part("item", F.lit(","), F.lit(i))

    return kept.select("source_id", F.col("pos").cast("int").alias("pos"), "item",
                       F.when(hourly, part(3)).otherwise(F.col("item")).alias("place"),
                       F.when(hourly, part(1).try_cast("double")).alias("lat"),
                       F.when(hourly, part(2).try_cast("double")).alias("lng"))


def expand_places(spark: SparkSession, base: str) -> DataFrame:
    """One row per place of each source's parameter list."""
    _, s, t = _inputs(spark, base)
    return expand_place_rows(s, t)


def weather_backfill_plan(spark: SparkSession, base: str, as_of: dt.date | None = None) -> DataFrame:
    """Requests due per hourly source and place: each day after the last
    successful day until the day before ``as_of``, then the live forecast."""
    f, s, t = _inputs(spark, base)
    places = (expand_place_rows(s, t).join(
        F.broadcast(s.select(F.col("id").alias("source_id"), "so_successcrawl")), "source_id")
        .join(F.broadcast(s.join(t, s.so_typeid == t.id).where(t.st_name == "hourly_forecast")
                          .select(s.id.alias("source_id"))), "source_id", "left_semi")
        .select("source_id", F.col("item").alias("place"), "so_successcrawl"))
    body = F.from_json("body", "hourly struct<data: array<string>>")
    ok_days = (f.where((F.col("http_status") == 200) & F.col("requested_day").isNotNull())
               .where(body.getField("hourly").getField("data").isNotNull())
               .groupBy("source_id", "place").agg(F.max("requested_day").alias("ok_day")))
    as_of_col = F.lit(as_of) if as_of is not None else f.select(
        F.max(F.to_date("fetched_at"))).scalar()
    planned = places.join(ok_days, ["source_id", "place"], "left").withColumn(
        "last_ok", F.greatest(F.to_date("so_successcrawl"), F.col("ok_day")))
    first, last = F.date_add("last_ok", 1), F.date_sub(as_of_col, 1)
    days = planned.select("source_id", "place", F.lit("day").alias("kind"), F.explode(
        F.when(F.col("last_ok").isNotNull() & (first <= last),
               F.sequence(first, last)).otherwise(F.array().cast("array<date>"))
    ).alias("requested_day"))
    live = planned.select("source_id", "place", F.lit("live").alias("kind"),
                          F.lit(None).cast("date").alias("requested_day"))
    return days.unionByName(live)


def pick_sources(spark: SparkSession, base: str, k: int = 1, seed: int = 0) -> DataFrame:
    """``k`` distinct sources chosen by a seeded hash order (all if fewer exist)."""
    _, s, _ = _inputs(spark, base)
    return (s.select(F.col("id").alias("source_id")).distinct()
            .orderBy(F.xxhash64(F.col("source_id"), F.lit(seed)), "source_id").limit(k))


def insert_new_weather(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """First-write-wins insert of current-condition packets; forward only fully new ones.

    A row is new when no earlier fetch (by fetched_at, then fetch_id) gave
    the same (sensor_id, ts).  The stored table keeps the first value per key.
    """
    f, s, t = _inputs(spark, base)
    rows = (flatten_current(fetches_of_type(f, s, t, "current_conditions"))
            .unionByName(flatten_grouped(fetches_of_type(f, s, t, "grouped_current"))))
    first = rows.groupBy("sensor_id", "ts").agg(
        F.min_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("first_fetch"))
    marked = rows.join(first, ["sensor_id", "ts"]).withColumn(
        "is_new", F.col("fetch_id") == F.col("first_fetch"))
    packets = marked.groupBy("fetch_id", "provider").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("is_new").alias("n_new"))
    packets = packets.withColumn("forwarded", F.col("n_rows") == F.col("n_new"))
    ns = namespace_of(base)
    stored = marked.where("is_new").select(*FLAT_COLUMNS).withColumn("day", F.to_date("ts"))
    t_ = F.unix_micros("fetched_at")
    upsert(spark, stored, table_path(spark, "weather_current", path, ns), "day",
           keep_max(["sensor_id", "ts"], [-t_, -F.col("fetch_id")]))
    packets = packets.checkpoint(eager=True)
    (marked.join(packets.where("forwarded").select("fetch_id"), "fetch_id", "left_semi")
     .select(*FLAT_COLUMNS).write.mode("overwrite")
     .parquet(table_path(spark, "weather_forwarded", None, ns)))
    return packets


def weather_star_build(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Node, type and sensor dimensions of the weather star, with stable ids.

    Ids are 64-bit hashes of the natural names: equal names give equal ids on
    every run, so reruns with more data keep existing ids.  Coordinates come
    from each node's latest fetch.
    """
    f, s, t = _inputs(spark, base)
    rows = all_weather_rows(spark, base)
    typed_fetches = f.join(F.broadcast(s.join(t, s.so_typeid == t.id).select(
        s.id.alias("source_id"), "st_name")), "source_id")
    coords = node_coordinates(typed_fetches)
    nodes = (rows.select("node_name", "fetch_id", "fetched_at").distinct()
             .join(coords, "fetch_id")
             .groupBy("node_name").agg(F.max_by(F.struct("lat", "lng"),
                                                F.struct("fetched_at", "fetch_id")).alias("c")))
    sensors = rows.select("sensor_id", "node_name", F.col("property").alias("type_name"),
                          "provider").distinct()
    catalog = read_table(spark, base, "channel_catalog")
    types = F.broadcast(catalog.select(F.col("layout").alias("provider"),
                                       F.col("channel").alias("type_name"), "phenomenon", "unit")
                        .dropDuplicates(["provider", "type_name"]))
    dims = (sensors.join(nodes, "node_name", "left").join(types, ["provider", "type_name"], "left")
            .select("sensor_id", "node_name", "type_name",
                    F.col("c.lat").alias("node_lat"), F.col("c.lng").alias("node_lng"),
                    "phenomenon", "unit",
                    F.xxhash64("sensor_id").alias("sensor_key"),
                    F.xxhash64("node_name").alias("node_key"),
                    F.xxhash64("type_name").alias("type_key")))
    dims = dims.checkpoint(eager=True)
    ns = namespace_of(base)
    root = table_path(spark, "weather_star", path, ns)
    (dims.groupBy("node_key", "node_name")
     .agg(F.first("node_lat").alias("node_lat"), F.first("node_lng").alias("node_lng"))
     .write.mode("overwrite").parquet(f"{root}/node"))
    # One row per type: a property shared by providers keeps one description.
    (dims.groupBy("type_key", "type_name")
     .agg(F.min("phenomenon").alias("phenomenon"), F.min("unit").alias("unit"))
     .write.mode("overwrite").parquet(f"{root}/type"))
    dims.select("sensor_key", "node_key", "type_key", "sensor_id").write.mode("overwrite") \
        .parquet(f"{root}/sensor")
    facts = max_per_key(rows, ["sensor_id", "ts"], _winner_order()).select(
        F.xxhash64("sensor_id").alias("sensor_key"), "ts", "value")
    facts.write.mode("overwrite").parquet(f"{root}/measurement")
    return dims


def read_star(spark: SparkSession, base: str, path: str | None = None,
              jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Read the weather star and join it for downstream use: one row per measurement
    with sensor, node, type and their attributes.

    With ``jdbc_url`` the node, type, sensor and measurement tables are read
    from a relational store; otherwise from the Parquet star that
    ``weather_star_build`` writes.
    """
    if jdbc_url:
        props = jdbc_properties or {}
        node, typ, sensor, meas = (spark.read.jdbc(jdbc_url, name, properties=props)
                                   for name in ("node", "type", "sensor", "measurement"))
    else:
        root = table_path(spark, "weather_star", path, namespace_of(base))
        if read_if_exists(spark, f"{root}/sensor") is None:
            weather_star_build(spark, base, path)
        node, typ, sensor, meas = (spark.read.parquet(f"{root}/{n}")
                                   for n in ("node", "type", "sensor", "measurement"))
    return (meas.join(sensor, "sensor_key").join(node, "node_key").join(typ, "type_key")
            .select("sensor_id", "node_name", "type_name", "phenomenon", "unit",
                    "node_lat", "node_lng", "ts", "value"))


def weather_replay(spark: SparkSession, base: str,
                   since: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc),
                   size: int = 50) -> DataFrame:
    """Each weather sensor's measurements after ``since`` in time order, in packets.

    Positions come from a bucketed row count per sensor, so a long history
    never sits in one task; envelopes (one per packet) are written too.
    """
    rows = weather_measurements(spark, base).where(F.col("ts") > F.lit(since))
    numbered = number_rows(rows.select("sensor_id", "ts", "value", "unit"), "sensor_id", ["ts"],
                           F.floor(F.unix_seconds("ts") / 86400), "_n")
    out = numbered.select("sensor_id", F.floor(F.col("_n") / size).cast("long").alias("packet_no"),
                          (F.col("_n") % size).cast("long").alias("pos"), "ts", "value", "unit")
    out = out.checkpoint(eager=True)
    envelopes = out.groupBy("sensor_id", "packet_no").agg(F.to_json(F.transform(
        F.sort_array(F.collect_list(F.struct("pos", "ts", "value", "unit"))),
        lambda m: F.struct(F.col("sensor_id").alias("name"),
                           F.date_format(m["ts"], "yyyy-MM-dd HH:mm:ss").alias("time"),
                           m["value"].alias("value"), m["unit"].alias("unit")))).alias("envelope"))
    envelopes.write.mode("overwrite").parquet(
        table_path(spark, "weather_replay_envelopes", None, namespace_of(base)))
    return out
