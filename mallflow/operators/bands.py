"""Labels and bands used by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mallflow.functions.rules import whole_number


def age_band(age: str = "age") -> Column:
    """'18-29', '30-49', '50+', or 'unknown' (under 18 or unreadable)."""
    a = whole_number(age)
    return (
        F.when(a.isNull() | (a < 18), "unknown")
        .when(a < 30, "18-29")
        .when(a < 50, "30-49")
        .otherwise("50+")
    )


def gender_group(gender: Column | str = "gender") -> Column:
    """'Male' or 'Female' for exactly those texts, else 'other'."""
    g = F.col(gender) if isinstance(gender, str) else gender
    return F.when(g.eqNullSafe("Male"), "Male").when(g.eqNullSafe("Female"), "Female").otherwise("other")
