"""Time conversions as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Milliseconds from 1970-01-01 to the GPS epoch, 1980-01-06 00:00:00 UTC.
GPS_EPOCH_MS = 315964800000
WEEK_MS = 604800000
REPORT_MS = 20  # a phasor unit reports 50 times per second


def gps_time(week: Column, second: Column, report: Column) -> Column:
    """Event time of a phasor report, without leap-second correction."""
    ms = (F.lit(GPS_EPOCH_MS) + week.cast("long") * WEEK_MS
          + second.cast("long") * 1000 + report.cast("long") * REPORT_MS)
    return F.timestamp_millis(ms)


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text in UTC with a ``Z`` suffix and milliseconds."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
