"""wattline: smart-grid time-series jobs on Spark DataFrames.

The library turns raw smart-meter readings, phasor messages, weather fetches,
holiday lists and site exports into one long measurement table, and computes
gap-filled series, rolling features and forecasts from it.  Every job is a
function from DataFrames (or a folder of Parquet tables) to a DataFrame, so
Catalyst plans the whole chain and the work is spread over the cluster.

Subpackages:
  sources    readers and parsers for the raw feeds
  functions  Column-level helpers (GPS time, ids, reprojection)
  operators  reusable DataFrame -> DataFrame building blocks
  plans      the end-to-end batch jobs, one function per job
  streaming  Structured Streaming forms of the ingest and phasor jobs
"""

__all__ = ["session"]
