"""Reading numbers out of free text, without ever raising under ANSI mode.

Both readers are pure JVM expressions (a regular-expression test and a cast),
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional white space, an optional sign, ASCII digits, white space.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), an optional exponent; white space around it is allowed.
DECIMAL_TEXT = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
# A customer id as the category rule expects it: ASCII digits only.
DIGITS_ONLY = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_integer(c: Column | str) -> Column:
    """64-bit integer of the text, or null when it is not an integer.

    Values beyond the 64-bit range are treated as unreadable.
    """
    # No match extracts '', which casts to null: one regex evaluation per value.
    return F.regexp_extract(_col(c), INTEGER_TEXT, 1).try_cast("bigint")


def is_integer(c: Column | str) -> Column:
    """Whether the text is an integer, however long."""
    return F.coalesce(_col(c).rlike(INTEGER_TEXT), F.lit(False))


def read_decimal(c: Column | str) -> Column:
    """Double of the text, or null when it is not an ASCII decimal number.

    Words such as NaN and Infinity, and non-ASCII digits, are unreadable. A
    huge exponent still reads, as an infinite double; see :func:`is_finite`.
    """
    return F.regexp_extract(_col(c), DECIMAL_TEXT, 1).try_cast("double")


def is_finite(c: Column | str) -> Column:
    """True for a non-null double that is neither infinite nor NaN."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
