"""Running a stream to completion and the shared write helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def landing_stream(spark: SparkSession, folder: str, schema: StructType,
                   max_files: int | None = 1) -> DataFrame:
    """A file stream over the Parquet files of a landing folder, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                checkpoint: str, available_now: bool = True) -> None:
    """Run ``handle`` on each micro-batch; with ``available_now`` until the
    source is drained.  Progress lives in ``checkpoint``, so a restart
    resumes after the last committed batch."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
