"""Writing tables: partition-wise upserts and inserts on plain Parquet.

Parquet has no MERGE, so an upsert reads the partitions the new rows touch,
resolves every key of those partitions, cuts the lineage with a reliable
checkpoint (in the shared checkpoint folder) and overwrites exactly those
partitions with dynamic partition overwrite.  Untouched partitions are never
read or rewritten.  A failed job leaves the old partitions in place, and
re-running with the same rows gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Resolver = Callable[[DataFrame, DataFrame], DataFrame]


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # a folder without rows has no schema
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def newest_wins(keys: Sequence[str]) -> Resolver:
    """Rows of the new batch replace stored rows with the same key."""
    def resolve(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.join(new.select(*keys), list(keys), "left_anti").unionByName(new)
    return resolve


def first_wins(keys: Sequence[str]) -> Resolver:
    """Stored rows are kept; only keys not yet stored are added."""
    def resolve(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.unionByName(new.join(old.select(*keys), list(keys), "left_anti"))
    return resolve


def write_partitioned(df: DataFrame, path: str, partition_by: str | Sequence[str],
                      mode: str = "overwrite") -> None:
    """Write one folder per partition value; rows are rebalanced first, so the
    number of files follows the size of a partition and not the number of tasks."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (df.hint("rebalance", *cols).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_by: str = "day") -> None:
    """Add a micro-batch to a stream's table in folders of its own.

    No stored row is read or rewritten; writing the same batch again replaces only its own rows.
    """
    write_partitioned(rows.withColumn("batch", F.lit(batch_id).cast("long")), path, ["batch", partition_by])


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The stored table, or no rows when a stream has written none yet."""
    stored = read_if_exists(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored.select(*schema.names)


def upsert(spark: SparkSession, new: DataFrame, path: str, partition_by: str,
           resolve: Resolver) -> DataFrame:
    """Fold ``new`` into the table at ``path``, rewriting only touched partitions.

    ``new`` must have the table's columns, including ``partition_by``.  The
    batch is computed once: written directly when the table is new, else kept
    as a reliable checkpoint while the touched partitions are rewritten; the
    batch's rows are returned.  Its distinct partition values (days) are a short list,
    fetched to prune the stored table statically.
    """
    stored = read_if_exists(spark, path)
    if stored is None:
        # A new table is exactly the batch: write it once and read it back.
        write_partitioned(new, path, partition_by)
        return spark.read.schema(new.schema).parquet(path).select(*new.columns)
    new = new.checkpoint(eager=True)
    touched = [r[0] for r in new.select(partition_by).distinct().collect()]
    if not touched:
        return new
    part = F.col(partition_by)
    old = stored.where(part.isin([v for v in touched if v is not None]) | (part.isNull() & F.lit(None in touched)))
    merged = resolve(old.select(*new.columns), new).checkpoint(eager=True)
    write_partitioned(merged, path, partition_by)
    return new


def max_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple.

    Written as ``max_by`` over a struct so that Spark aggregates partially on
    the map side; a hot key never lands whole in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*rest), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*")


def keep_max(keys: Sequence[str], order: Sequence[Column]) -> Resolver:
    """Stored and new rows compete; per key the largest ``order`` tuple wins.

    Re-applying the same rows therefore changes nothing.
    """
    def resolve(old: DataFrame, new: DataFrame) -> DataFrame:
        return max_per_key(old.unionByName(new), keys, order)
    return resolve
