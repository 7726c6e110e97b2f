"""Weather jobs without a single SQL statement: the star and the source pick."""

from __future__ import annotations

from pyspark.sql import functions as F

from wattline.plans import weather


def test_star_round_trip_and_stable_ids(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("star"))
    dims = weather.weather_star_build(spark, sf001, path=path).toPandas()
    assert dims.sensor_id.is_unique and dims.sensor_key.is_unique
    assert (dims.groupby("node_name").node_key.nunique() == 1).all()
    assert (dims.groupby("node_key").node_name.nunique() == 1).all()
    again = weather.weather_star_build(spark, sf001, path=path).toPandas()
    pairs = dims.merge(again, on="sensor_id")
    assert (pairs.sensor_key_x == pairs.sensor_key_y).all()
    # The joined star gives back exactly the measurement rows.
    star = weather.read_star(spark, sf001, path=path).select("sensor_id", "ts", "value")
    rows = weather.weather_measurements(spark, sf001).select("sensor_id", "ts", "value")
    assert star.count() == rows.count()
    assert star.exceptAll(rows).count() == 0 and rows.exceptAll(star).count() == 0


def test_star_coordinates_come_from_latest_fetch(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("star2"))
    dims = weather.weather_star_build(spark, sf001, path=path)
    fio = weather.flatten_hourly_weather(spark, sf001).select("node_name", "fetch_id", "fetched_at")
    fetches = spark.read.parquet(f"{sf001}/weather_fetches.parquet").select("fetch_id", "place")
    latest = (fio.distinct().join(fetches, "fetch_id").toPandas()
              .sort_values(["fetched_at", "fetch_id"]).groupby("node_name").tail(1))
    want = {r.node_name: (float(r.place.split(",")[0]), float(r.place.split(",")[1]))
            for r in latest.itertuples()}
    got = {r.node_name: (r.node_lat, r.node_lng)
           for r in dims.where(F.col("node_name").startswith("FIO-")).collect()}
    assert got == want


def test_pick_sources_is_seeded_and_covers_all(spark, sf001):
    ids = {r.id for r in spark.read.parquet(f"{sf001}/weather_sources.parquet").collect()}
    first = [r.source_id for r in weather.pick_sources(spark, sf001, k=3, seed=11).collect()]
    assert len(set(first)) == 3 and set(first) <= ids
    assert first == [r.source_id for r in weather.pick_sources(spark, sf001, k=3, seed=11).collect()]
    assert {r.source_id for r in weather.pick_sources(spark, sf001, k=100).collect()} == ids
    chosen = {weather.pick_sources(spark, sf001, k=1, seed=s).first().source_id for s in range(60)}
    assert chosen == ids
