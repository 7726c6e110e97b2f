"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``
(a single file or a directory of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.session import ensure_utc


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def namespace_of(base: str) -> str:
    """A short name for a data folder, used to keep its written tables apart."""
    return base.rstrip("/").split("/")[-1] or "data"
