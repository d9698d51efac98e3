"""From position messages to in-fence positions.

All steps are projections and filters, so they pipeline into the scan in one
code-generated stage and need no shuffle. Payload text is never trimmed or
rewritten: published rows keep the original field text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallflow.functions.messages import utf8
from mallflow.functions.numbers import is_finite, read_decimal


@dataclass(frozen=True)
class Geofence:
    """A circle on the flat tracker grid; the default is the mall."""

    cx: float = 100.0
    cy: float = 100.0
    radius: float = 100.0


MALL = Geofence()


def project_envelope(messages: DataFrame) -> DataFrame:
    """Only key and value of each message; the other envelope columns are dropped."""
    return messages.select("key", "value")


def parse_positions(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Position rows of four text columns from key/value messages.

    The value (UTF-8) is split at every comma with no trimming or quote
    handling; fields 1-3 become customerId, xCoordinate and yCoordinate (null
    when absent, extra fields ignored). The key text is clientTimestamp.
    ``keep`` names envelope columns carried along after the four.
    """
    parts = F.split(utf8("value"), ",", -1)
    return messages.select(
        F.get(parts, 0).alias("customerId"),
        F.get(parts, 1).alias("xCoordinate"),
        F.get(parts, 2).alias("yCoordinate"),
        utf8("key").alias("clientTimestamp"),
        *keep,
    )


def coordinates(positions: DataFrame) -> tuple[Column, Column]:
    """Readable x and y of a position (doubles, null when unreadable)."""
    return read_decimal(positions["xCoordinate"]), read_decimal(positions["yCoordinate"])


def squared_distance(x: Column, y: Column, fence: Geofence = MALL) -> Column:
    # pow(d, 2) is exactly d * d on the JVM and names each coordinate once.
    return F.pow(F.lit(fence.cx) - x, 2) + F.pow(F.lit(fence.cy) - y, 2)


def inside(x: Column, y: Column, fence: Geofence = MALL) -> Column:
    """Strictly inside the circle; a point on the circle is outside. Null-safe: false."""
    return F.coalesce(squared_distance(x, y, fence) < F.lit(fence.radius * fence.radius), F.lit(False))


def filter_geofence(positions: DataFrame, fence: Geofence = MALL) -> DataFrame:
    """Positions strictly inside ``fence``; both coordinates must be readable."""
    x, y = coordinates(positions)
    return positions.where(inside(x, y, fence))


def with_distance(positions: DataFrame, fence: Geofence = MALL) -> DataFrame:
    """Adds ``distance`` (double) from the fence centre; rows are not filtered."""
    x, y = coordinates(positions)
    return positions.withColumn("distance", F.sqrt(squared_distance(x, y, fence)))


def readable_finite(positions: DataFrame) -> DataFrame:
    """Positions whose coordinates are readable and finite, with doubles x and y."""
    x, y = coordinates(positions)
    return positions.withColumn("x", x).withColumn("y", y).where(is_finite("x") & is_finite("y"))


def fence_events(messages: DataFrame, keep: Sequence[str] = (), fence: Geofence = MALL) -> DataFrame:
    """Parsed in-fence positions carrying the envelope columns in ``keep``."""
    return filter_geofence(parse_positions(messages, keep), fence)
