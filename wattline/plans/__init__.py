"""End-to-end batch jobs.

Each job takes the Spark session and the folder holding the input tables
(plus keyword parameters) and returns a DataFrame.  Jobs that keep a table
(the measurement table, forecasts, the site registry, ...) write it under the
shared folder of ``spark.checkpoint.dir`` unless a path is passed.
"""
