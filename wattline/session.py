"""Session settings and the location of written tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

UTC_CONF = "spark.sql.session.timeZone"


def build_session(app: str = "wattline", master: str | None = None,
                  checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs expect: UTC, AQE and no UI.

    On a cluster leave ``master`` and ``checkpoint_dir`` unset so that the
    cluster's own settings apply.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config(UTC_CONF, "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """All jobs compute hours, days and weekdays in UTC."""
    if spark.conf.get(UTC_CONF, None) != "UTC":
        spark.conf.set(UTC_CONF, "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables and lineage cuts live there, so they survive the loss of
    any executor.  Raises when the session names no such folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder, or pass a table path")
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str, path: str | None = None,
               namespace: str | None = None) -> str:
    """Path of a written table: ``path`` when given, else a folder in the shared dir."""
    if path:
        return path
    parts = [shared_dir(spark), "wattline-tables"]
    if namespace:
        parts.append(namespace)
    parts.append(name)
    return "/".join(parts)
