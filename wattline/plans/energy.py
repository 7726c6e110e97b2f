"""Energy per meter and day, from power readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.operators.readings import merge_partial_readings
from wattline.sources.tables import read_table

DAY_S = 86_400
HOLD_S = 3_600       # how long a reading stands for the power after it, at most


def _power(readings: DataFrame, feed: str, consumed: list[str], generated: list[str]) -> DataFrame:
    """(feed, node_id, stamp, channel, kw) of both directions; a missing phase leaves the sum out."""
    merged = merge_partial_readings(readings.select("seq", "node_id", "stamp", *consumed, *generated))
    sides = [F.struct(F.lit(name).alias("channel"), sum((F.col(c) for c in cols[1:]), F.col(cols[0])).alias("kw"))
             for name, cols in (("pc", consumed), ("pg", generated))]
    return (merged.select(F.lit(feed).alias("feed"), "node_id", "stamp", F.inline(F.array(*sides)))
            .where("kw is not null and stamp is not null"))


def held_power(power: DataFrame) -> DataFrame:
    """(feed, node_id, channel, day, kw, hours): how long each reading holds on each day it reaches.

    The next reading only matters within the hour, so each day of a node is a window of its own that
    also sees the first hour of the day after.
    """
    home = F.floor(F.col("stamp") / DAY_S)
    seen_by = F.when(F.col("stamp") % DAY_S < HOLD_S, F.array(home, home - 1)).otherwise(F.array(home))
    w = Window.partitionBy("feed", "node_id", "channel", "seen").orderBy("stamp")
    midnight = (F.col("home") + 1) * DAY_S
    end = F.least(F.lead("stamp").over(w), F.col("stamp") + HOLD_S)
    held = (power.select("*", home.alias("home"), F.explode(seen_by).alias("seen"))
            .withColumn("end", end).where("home = seen"))
    pieces = F.array(F.struct(F.col("home").alias("d"), (F.least("end", midnight) - F.col("stamp")).alias("s")),
                     F.struct((F.col("home") + 1).alias("d"), (F.col("end") - midnight).alias("s")))
    return (held.select("feed", "node_id", "channel", "kw", F.inline(pieces)).where("s > 0")
            .select("feed", "node_id", "channel", F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "kw",
                    (F.col("s") / 3600).alias("hours")))


def daily_energy(spark: SparkSession, base: str) -> DataFrame:
    """Energy consumed and generated per meter and day in both meter feeds, and the hours covered."""
    phases = [[f"{c}{i}" for i in (1, 2, 3)] for c in ("pc", "pg")]
    power = (_power(read_table(spark, base, "meter_readings"), "total", ["pc"], ["pg"])
             .union(_power(read_table(spark, base, "phase_readings"), "phase", *phases)))
    consumed = F.col("channel") == "pc"
    energy = F.col("kw") * F.col("hours")
    return held_power(power).groupBy("feed", "node_id", "day").agg(
        F.sum(F.when(consumed, energy)).alias("consumed_kwh"), F.sum(F.when(~consumed, energy)).alias("generated_kwh"),
        F.coalesce(F.sum(F.when(consumed, F.col("hours"))), F.lit(0.0)).alias("covered_h"))
