"""Order-dependent work on long series without a one-task-per-key window.

A window partitioned only by node sends a node's whole history to one task;
with one node holding a large share of all rows that task becomes the job.
These helpers cut each key's series into ordered buckets instead:

* ``number_rows`` gives every row its position in the key's order: a count
  per (key, bucket), a running sum over the (small) bucket table, plus a row
  number inside the bucket.
* ``value_at_offset`` reads a column ``m`` rows back by an equi-join on
  (key, position - m), which hash-partitions on both columns.
* ``bucketed_rolling`` evaluates trailing time windows per (key, bucket),
  where each bucket also receives the last ``size`` seconds of the bucket
  before it as context rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from wattline.operators.rolling import SECOND_US


def number_rows(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                name: str = "pos") -> DataFrame:
    """Add ``name``: the 0-based position of each row in its key's ``order``.

    ``bucket`` must be monotone in ``order`` (for example the order column
    divided by a constant).  The local row number and the bucket's size come
    from one window over (key, bucket); the per-bucket offsets are a running
    sum over the small table of bucket sizes, joined back.  Both branches
    share the one shuffle of the input.
    """
    part = Window.partitionBy(key, "_bucket")
    local = (df.withColumn("_bucket", bucket)
             .withColumn("_local", F.row_number().over(part.orderBy(*order)) - 1)
             .withColumn("_bucket_rows", F.count(F.lit(1)).over(part)))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (local.select(key, "_bucket", "_bucket_rows").distinct()
               .select(key, "_bucket",
                       F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset")))
    return (local.join(offsets, [key, "_bucket"])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_offset", "_bucket_rows"))


def value_at_offset(df: DataFrame, key: str, pos: str, cols: Sequence[str], m: int,
                    suffix: str) -> DataFrame:
    """Add ``<col><suffix>``: the value of each column ``m`` positions earlier."""
    earlier = df.select(key, (F.col(pos) + m).alias(pos),
                        *[F.col(c).alias(c + suffix) for c in cols])
    return df.join(earlier, [key, pos], "left")


def trailing_extreme(us: np.ndarray, values: pa.Array, size_us: int, largest: bool) -> pa.Array:
    """Smallest or largest value in ``[t - size, t]`` at each of the ascending times ``us``.

    Two overlapping spans whose length is a power of two cover each window, so
    a row costs the same however many rows its window holds.  As in SQL, nulls
    are left out and NaN is the largest number.
    """
    known = values.is_valid().to_numpy(zero_copy_only=False)
    pick = np.maximum if largest else np.fmin
    best = np.where(known, values.fill_null(0).to_numpy(zero_copy_only=False), -np.inf if largest else np.nan)
    start, end = np.searchsorted(us, us - size_us, "left"), np.searchsorted(us, us, "right")
    seen = np.concatenate([[0], np.cumsum(known)])
    level = np.frexp(end - start)[1] - 1
    out = np.empty(len(us))
    for k in range(level.max(initial=-1) + 1):          # best[i] covers the rows from i to i + 2^k - 1
        rows = np.flatnonzero(level == k)
        out[rows] = pick(best[start[rows]], best[end[rows] - (1 << k)])
        best = pick(best[:-(1 << k)], best[1 << k:])
    return pa.array(out, mask=seen[end] == seen[start])


def trailing_moment(us: np.ndarray, values: pa.Array, size_us: int, statistic: str) -> pa.Array:
    """Count, mean or sample variance of the values in ``[t - size, t]``, as differences of running sums.

    Values are centred on their mean first, which keeps the variance free of cancellation.
    """
    known = values.is_valid().to_numpy(zero_copy_only=False)
    numbers = values.fill_null(0).to_numpy(zero_copy_only=False)
    start, end = np.searchsorted(us, us - size_us, "left"), np.searchsorted(us, us, "right")

    def window_sums(x: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(x)])
        return running[end] - running[start]

    n = window_sums(known)
    if statistic == "count":
        return pa.array(n, pa.int64())
    centre = numbers[known].mean() if known.any() else 0.0
    centred = np.where(known, numbers - centre, 0.0)
    s1, some = window_sums(centred), np.maximum(n, 1)
    if statistic == "mean":
        return pa.array(centre + s1 / some, mask=n == 0)
    spread = np.maximum(0.0, (window_sums(centred * centred) - s1 * s1 / some) / np.maximum(n - 1, 1))
    return pa.array(np.where(n == 1, 0.0, spread), mask=n == 0)


def bucketed_rolling(df: DataFrame, key: str, ts: str,
                     specs: Sequence[tuple[str, str, str, float]],
                     bucket_s: float | None = None) -> DataFrame:
    """Trailing-window statistics ``[t - size, t]`` per key, split into time buckets.

    ``specs`` are ``(name, statistic, column, size_seconds)``.  Buckets are at
    least as long as the widest window, so one bucket of context suffices.
    All statistics of a bucket are computed together, and the cost per row
    does not grow with the number of rows in its window.
    """
    widest = max(size for _, _, _, size in specs)
    bucket_us = int(max(bucket_s or 0, widest, 1) * SECOND_US)
    widest_us = int(widest * SECOND_US)
    t = F.unix_micros(F.col(ts))
    home = F.floor(t / bucket_us)
    # A row near the end of its bucket is also context for the next bucket.
    spill = (t - home * bucket_us) >= (bucket_us - widest_us)
    targets = F.when(spill, F.array(home, home + 1)).otherwise(F.array(home))
    exploded = df.where(F.col(ts).isNotNull()).select(
        "*", home.alias("_home"), F.explode(targets).alias("_bucket"), t.alias("_us"))

    def add(table: pa.Table) -> pa.Table:
        table = table.sort_by("_us").combine_chunks()
        us, at_home = table["_us"].to_numpy(), pc.equal(table["_home"], table["_bucket"])
        columns = {col: table[col].cast(pa.float64()).combine_chunks() for _, _, col, _ in specs}
        for name, statistic, col, size in specs:
            size_us = int(round(size * SECOND_US))
            table = table.append_column(name, trailing_extreme(us, columns[col], size_us, statistic == "max")
                                        if statistic in ("min", "max") else
                                        trailing_moment(us, columns[col], size_us, statistic))
        return table.drop_columns(["_home", "_bucket", "_us"]).filter(at_home)

    added = [StructField(name, LongType() if statistic == "count" else DoubleType()) for name, statistic, *_ in specs]
    return exploded.groupBy(key, "_bucket").applyInArrow(add, StructType([*df.schema, *added]))


def values_at_offsets(df: DataFrame, key: str, pos: str, lags: dict[str, set[int]]) -> DataFrame:
    """Add ``<col>_<m>`` for every column and offset in ``lags`` with one shuffle.

    Each row is sent to the positions that read it (``pos + m``); one
    aggregation per (key, position) gathers all lagged values, and one join
    attaches them.
    """
    cols = sorted(lags)
    offsets = sorted({m for ms in lags.values() for m in ms})
    sent = df.select(key, F.explode(F.array(*[
        F.struct((F.col(pos) + m).alias(pos), F.lit(m).alias("_m")) for m in offsets])).alias("_x"),
        *cols).select(key, "_x.*", *cols)
    gathered = sent.groupBy(key, pos).agg(*[
        F.max(F.when(F.col("_m") == m, F.col(c))).alias(f"{c}_{m}")
        for c in cols for m in sorted(lags[c])])
    return df.join(gathered, [key, pos], "left")
