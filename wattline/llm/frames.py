"""Reading tables, joins behind a size check, and id rows per document."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000
FILTER_BITS = 27             # a filter of 2^27 bits takes 16 MB, whatever it is built from
FILTER_BLOCK = 1 << 15
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Pass at most ``rows`` rows at once between the JVM and Python in jobs that run inside this block.

    Whole texts are long: the default of 10,000 rows takes tens of megabytes on both sides of every task.
    """
    before = spark.conf.get(BATCH_ROWS)
    if int(before) <= 0 or int(before) > rows:
        spark.conf.set(BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove shuffle files as soon as the query that wrote them ends, for queries built and stored inside this block.

    Shuffled texts otherwise stay on disk, beside what was stored, until the JVM next collects garbage.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def join_by_size(left: DataFrame, right: DataFrame, on: str | list[str], how: str,
                 max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join with ``right`` broadcast when it has at most ``max_rows`` rows, else shuffled.

    ``right`` must be cheap to count: a checkpointed or stored table of narrow rows.
    """
    small = right.limit(max_rows + 1).count() <= max_rows
    return left.join(F.broadcast(right) if small else right, on, how)


def _mark(hashed: Callable[[pa.RecordBatch], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
        for batch in batches:
            bit = hashed(batch).view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            np.bitwise_or.at(marks, bit >> np.uint64(3), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8))
        for i, block in enumerate(marks.reshape(-1, FILTER_BLOCK)):
            if block.any():
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([block.tobytes()])], ["block", "marks"])
    return run


def _only_column(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy()


def _unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, marks in zip(batch["block"].to_pylist(), batch["marks"]):
            mine = total.setdefault(block, np.zeros(FILTER_BLOCK, np.uint8))
            mine |= np.frombuffer(marks.as_buffer(), np.uint8)
    for block, marks in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([marks.tobytes()])], ["block", "marks"])


def key_filter(keys: DataFrame, hashed: Callable[[pa.RecordBatch], np.ndarray] = _only_column):
    """Broadcast a filter of fixed size that lets all of the given keys pass, and few others.

    ``hashed`` gives the 64-bit hashes of a batch of keys; by default they are the only column.

    It only saves work: what passes still has to be joined with the keys.
    """
    marks = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    parts = keys.mapInArrow(_mark(hashed), "block long, marks binary").repartition("block")
    for row in parts.mapInArrow(_unite, "block long, marks binary").collect():
        marks[row.block * FILTER_BLOCK:(row.block + 1) * FILTER_BLOCK] = np.frombuffer(row.marks, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(marks)


def may_contain(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return marks[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0
