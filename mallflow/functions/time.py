"""Time expressions that give the same answer in every session time zone.

Calendar fields are computed from epoch microseconds, so a job's UTC dates,
hours and keys do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A client reading time: ISO-8601 with 'T', seconds, an optional fraction of one
# to three digits, and 'Z' or an explicit +HH:MM / -HH:MM offset.
CLIENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_to(ts: Column, unit: int) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit)))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(c: Column | str) -> Column:
    """Start of the UTC hour of a timestamp."""
    return _floor_to(_col(c), MICROS_PER_HOUR)


def utc_minute(c: Column | str) -> Column:
    """Start of the UTC minute of a timestamp."""
    return _floor_to(_col(c), MICROS_PER_MINUTE)


def utc_midnight(c: Column | str) -> Column:
    """The last UTC midnight at or before a timestamp."""
    return _floor_to(_col(c), MICROS_PER_DAY)


def parse_client_time(c: Column | str) -> Column:
    """Instant named by an ISO-8601 reading time with an explicit offset; else null.

    Epoch numbers, a space in place of 'T', a missing offset or an impossible
    calendar date are all unreadable.
    """
    text = _col(c)
    return F.when(text.rlike(CLIENT_TIME_TEXT), text.try_cast("timestamp"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds, with a fraction (double)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return diff / F.lit(float(MICROS_PER_SECOND))


def iso_utc_millis(c: Column | str) -> Column:
    """'yyyy-MM-ddTHH:mm:ss.SSSZ' in UTC, milliseconds truncated; null for null."""
    micros = F.unix_micros(_col(c))
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    in_day = micros - day * F.lit(MICROS_PER_DAY)
    millis = F.floor(in_day / F.lit(1000))

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.lit("T"),
        two(F.floor(millis / 3_600_000)),
        F.lit(":"),
        two(F.floor(millis / 60_000) % 60),
        F.lit(":"),
        two(F.floor(millis / 1000) % 60),
        F.lit("."),
        F.lpad((millis % 1000).cast("string"), 3, "0"),
        F.lit("Z"),
    )
