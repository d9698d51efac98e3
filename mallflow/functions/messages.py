"""Message encodings: bytes to text, rows to keyed JSON, readings to positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from mallflow.functions.time import iso_utc_millis


def utf8(c: Column | str) -> Column:
    """UTF-8 text of a binary column (null stays null)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def json_object(columns: Sequence[str]) -> Column:
    """One JSON object of the named columns, in order; null members are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "true"})


def position_key(observed_at: Column | str) -> Column:
    """Message key of a reading: UTC time with milliseconds and 'Z'; '' for null."""
    return F.coalesce(iso_utc_millis(observed_at), F.lit(""))


def position_value(person_id: Column | str, x: Column | str, y: Column | str) -> Column:
    """Message value 'id,x,y' with each null written as empty text (always two commas)."""

    def text(c: Column | str) -> Column:
        col = F.col(c) if isinstance(c, str) else c
        return F.coalesce(col.cast("string"), F.lit(""))

    return F.concat(text(person_id), F.lit(","), text(x), F.lit(","), text(y))
