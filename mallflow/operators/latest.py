"""First and last rows per key, as aggregations rather than windows.

``min``/``max`` over a struct is a regular aggregate with a map-side partial
step, so a key holding a large share of all rows is reduced on every mapper
before the shuffle; no task ever holds one key's rows at once (a window
partitioned by the key would). Struct order compares fields left to right with
nulls first, which gives "ties by ..." for free.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    largest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row with the smallest (or largest) ``order`` tuple.

    Output columns: keys, then order columns, then payload columns.
    """
    cols = [c for c in [*order, *payload] if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols]).alias("_best")
    agg = F.max(packed) if largest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_best"))
    return picked.select(*keys, *[F.col("_best")[c].alias(c) for c in cols])
