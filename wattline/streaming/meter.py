"""Incremental meter ingest: each micro-batch adds its merge states, which are folded on read.

The stored table keeps each reading's merge state, one row per reading with
all its channels (the seq of the record that gave a value, and whether some
record held 0.0).  A batch computes the merge state of its own records and
adds it in a folder of its own; reading combines the states of the same
(node, time) -- lowest seq wins, zero flags are ORed -- and only then makes one
row per channel with its name, unit and coordinates.  The combination is
associative and idempotent, so late partial records update earlier readings,
the split into batches does not matter, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators.readings import channel_columns, fold_reading_states
from wattline.operators.tables import read_or_empty
from wattline.plans.inputs import MEASUREMENT_COLUMNS, reading_states, rows_from_states
from wattline.streaming.common import run_batches


def ingest_stream(spark: SparkSession, readings: DataFrame, registry: DataFrame,
                  catalog: DataFrame, states: str, checkpoint: str) -> DataFrame:
    """Run the incremental ingest of a stream of wide total readings into the table
    ``states``; returns the measurements of all readings so far."""
    channels = channel_columns(readings)

    def handle(batch: DataFrame, batch_id: int) -> None:
        reading_states(batch, channels).write.mode("overwrite").parquet(f"{states}/batch={batch_id}")

    run_batches(readings, handle, checkpoint)
    nothing = reading_states(spark.createDataFrame([], readings.schema), channels)
    merged = fold_reading_states(read_or_empty(spark, states, nothing.schema), channels)
    return rows_from_states(merged, registry, catalog, "total", channels).select(*MEASUREMENT_COLUMNS)
