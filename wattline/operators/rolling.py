"""Trailing time windows, lags and differences per series.

Windows are range frames ``[t - size, t]`` over the microsecond time of each
sample, both ends included; variance is the sample variance and 0 for a
single sample.  All frames of one call share a single partition-and-sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND_US = 1_000_000

# Named trailing aggregates of the day-ahead model: statistic and window.
# h, d, w and m are one hour, one day, seven days and thirty days.
NAMED_AGGREGATES = [
    ("ma1h", "mean", 3600), ("ma6h", "mean", 6 * 3600), ("ma1d", "mean", 86400),
    ("ma1w", "mean", 7 * 86400), ("ma1m", "mean", 30 * 86400),
    ("min1d", "min", 86400), ("min1w", "min", 7 * 86400),
    ("max1d", "max", 86400), ("max1w", "max", 7 * 86400),
    ("var6h", "var", 6 * 3600), ("var1d", "var", 86400), ("var1w", "var", 7 * 86400),
]


def trailing(key: str | Sequence[str], size_us: int, ts: str = "ts"):
    keys = [key] if isinstance(key, str) else list(key)
    return (Window.partitionBy(*keys).orderBy(F.unix_micros(F.col(ts)))
            .rangeBetween(-size_us, 0))


def stat(name: str, col: Column | str, w) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    if name == "mean":
        return F.avg(c).over(w)
    if name == "min":
        return F.min(c).over(w)
    if name == "max":
        return F.max(c).over(w)
    if name == "var":
        return F.coalesce(F.var_samp(c).over(w),
                          F.when(F.count(c).over(w) == 1, F.lit(0.0)))
    if name == "count":
        return F.count(c).over(w)
    raise ValueError(f"unknown statistic {name}")


def rolling_columns(df: DataFrame, key, specs: Sequence[tuple[str, str, str, float]],
                    ts: str = "ts") -> DataFrame:
    """Add one column per ``(name, statistic, column, size_seconds)`` spec."""
    cols = [stat(s, c, trailing(key, int(round(size * SECOND_US)), ts)).alias(n)
            for n, s, c, size in specs]
    return df.select("*", *cols)


def rolling_mse(err: Column, n: int, w) -> Column:
    """Mean of squared errors over the current and previous ``n`` rows."""
    return F.avg(err * err).over(w.rowsBetween(-n, 0))
