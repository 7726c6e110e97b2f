"""Context files: the site export, holiday lists, site registries as JSON and
calendar CSVs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SITE_COLUMNS = ["node_id", "lnode_id", "xdb_id", "xpos", "ypos"]


def read_site_export(spark: SparkSession, path: str) -> DataFrame:
    """The GIS site export: ';'-separated with a header, every column as text
    (coordinates keep their decimal commas for ``clean_sites``)."""
    raw = spark.read.option("sep", ";").option("header", True).option("inferSchema", False).csv(path)
    named = {"NodeId": "node_id", "LNodeId": "lnode_id", "XDbId": "xdb_id", "XPos": "xpos",
             "YPos": "ypos", "Street": "street"}
    out = raw.select(*[F.col(c).alias(named.get(c, c)) for c in raw.columns])
    if "street" not in out.columns:
        out = out.withColumn("street", F.lit(None).cast("string"))
    return out


def read_holiday_list(spark: SparkSession, path: str) -> DataFrame:
    """One date per line, no header; blank lines are skipped."""
    lines = spark.read.text(path)
    return (lines.select(F.trim("value").alias("value")).where(F.col("value") != "")
            .select(F.to_date("value").alias("day")).where(F.col("day").isNotNull()))


def read_site_registry_json(spark: SparkSession, path: str, swapped: bool = True) -> DataFrame:
    """A JSON array of ``{id, lng, lat}`` site entries.

    Older registry files store latitude under ``lng`` and longitude under
    ``lat``; ``swapped`` reads them the right way round.
    """
    raw = spark.read.option("multiLine", True).schema(
        "id string, lng double, lat double").json(path)
    lat, lng = ("lng", "lat") if swapped else ("lat", "lng")
    return raw.select(F.col("id").alias("node_id"), F.col(lat).alias("lat"), F.col(lng).alias("lng"))


def read_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """A ';' calendar file whose data rows end with an extra ';' the header
    lacks: read permissively, take the named columns."""
    raw = (spark.read.option("sep", ";").option("header", True).option("mode", "PERMISSIVE")
           .csv(path))
    ints = [c for c in raw.columns if c != "timestamp" and not c.startswith("_c")]
    return raw.select(F.to_timestamp("timestamp").alias("ts"),
                      *[F.col(c).try_cast("int").alias(c) for c in ints])


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Save a dataset as Parquet (default), CSV with a header, or JSON lines."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).option("sep", ";").csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)
