"""Structured Streaming forms of the ingest and phasor jobs.

Every stream reads a source of raw rows (a landing folder of Parquet files,
or any other streaming source of the same schema), keeps its progress in a
checkpoint, and writes idempotently: replaying a micro-batch after a failure
leaves the same table.  The final tables equal the batch jobs' results
whatever the micro-batch split.
"""
