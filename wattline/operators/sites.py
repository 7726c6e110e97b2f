"""Site registry: cleaning the GIS export and attaching coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.geo import gk_to_wgs84
from wattline.functions.ids import pad_node_id, parse_decimal_comma


def clean_sites(raw: DataFrame) -> DataFrame:
    """Drop meter id '0', pad ids to nine characters, parse decimal commas.

    Keeps duplicates; rows whose coordinates do not parse are dropped.
    Output: node_id, easting, northing, street (trimmed, empty as null).
    """
    street = F.trim(F.col("street"))
    return (raw.where(F.col("node_id") != "0")
            .select(pad_node_id(F.col("node_id")).alias("node_id"),
                    parse_decimal_comma(F.col("xpos")).alias("easting"),
                    parse_decimal_comma(F.col("ypos")).alias("northing"),
                    F.when(street != "", street).alias("street"))
            .where(F.col("easting").isNotNull() & F.col("northing").isNotNull()))


def site_registry(raw: DataFrame, decimals: int = 5) -> DataFrame:
    """One row per meter with WGS84 lat/lng, from its smallest (easting, northing) row.

    The export lists a meter up to three times; the aggregate is partial, so
    the shuffle carries one row per meter and map task.
    """
    cleaned = clean_sites(raw)
    pick = F.min(F.struct("easting", "northing", "street")).alias("site")
    one = cleaned.groupBy("node_id").agg(pick).select("node_id", "site.*")
    placed = gk_to_wgs84(one, "easting", "northing")
    return placed.select("node_id",
                         F.round("lat", decimals).alias("lat"),
                         F.round("lng", decimals).alias("lng"),
                         "street")


def attach_coordinates(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Left lookup of lat/lng by exact node id, defaulting to (0.0, 0.0).

    The registry holds one row per meter, so the join never multiplies rows.
    No broadcast hint: AQE turns this into a broadcast join when the
    registry's runtime size is under the threshold, and keeps a shuffled
    join (with skew splitting) when it is not.
    """
    coords = registry.select("node_id", F.col("lat").alias("_lat"), F.col("lng").alias("_lng"))
    return (df.join(coords, "node_id", "left")
            .withColumn("lat", F.coalesce("_lat", F.lit(0.0)))
            .withColumn("lng", F.coalesce("_lng", F.lit(0.0)))
            .drop("_lat", "_lng"))
