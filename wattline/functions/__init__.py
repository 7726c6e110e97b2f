"""Column-level helpers used inside the jobs; all are Spark built-in expressions."""
