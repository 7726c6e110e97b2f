"""Identifier and text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NODE_ID_WIDTH = 9


def pad_node_id(raw: Column, width: int = NODE_ID_WIDTH) -> Column:
    """Left-pad with zeros to ``width`` characters; longer ids stay as they are.

    ``lpad`` alone would cut longer ids, hence the length guard.
    """
    return F.when(F.length(raw) < width, F.lpad(raw, width, "0")).otherwise(raw)


def hyphenate(text: Column) -> Column:
    """Spaces become hyphens, as in sensor and node names."""
    return F.replace(text, F.lit(" "), F.lit("-"))


def sensor_name(node_id: Column, phenomenon: Column, channel: Column) -> Column:
    """``<node>-<phenomenon with spaces as hyphens>-<channel>``."""
    return F.concat_ws("-", node_id, hyphenate(phenomenon), channel)


def parse_decimal_comma(text: Column) -> Column:
    """Parse a number written with a decimal comma; null when it does not parse."""
    cleaned = F.trim(F.replace(text, F.lit(","), F.lit(".")))
    return cleaned.try_cast("double")
