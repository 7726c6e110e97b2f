"""The channel catalog: phenomenon and unit per layout and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def channels_of(catalog: DataFrame, layout: str) -> DataFrame:
    """Catalog rows of one layout, deduplicated.  The catalog is a fixed,
    small reference table, so joins against it are broadcast."""
    return F.broadcast(catalog.where(F.col("layout") == layout)
                       .select("channel", "phenomenon", "unit").dropDuplicates(["channel"]))


def attach_types(df: DataFrame, catalog: DataFrame, layout: str, how: str = "inner",
                 channel_col: str = "channel") -> DataFrame:
    """Add phenomenon and unit for each row's channel."""
    types = channels_of(catalog, layout).withColumnRenamed("channel", channel_col)
    return df.join(types, channel_col, how)
