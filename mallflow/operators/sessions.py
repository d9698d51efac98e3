"""Cutting a person's events into visits separated by more than a gap.

Two events in the same gap-wide time bucket are less than one gap apart, so a
visit can only end between buckets. The events are therefore first reduced to
one row per (person, bucket) -- first time, last time, count -- by an
aggregation with map-side partial aggregation, which no hot person can skew.
Visits are then cut on those bucket rows, whose number per person is bounded
by the time span divided by the gap, not by how many events the person sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60


def visits(events: DataFrame, person: str, ts: str, gap_seconds: int = GAP_SECONDS, tasks: int | None = None) -> DataFrame:
    """One row per visit: person, visit_start, visit_end, events.

    A new visit starts at a person's first event and whenever the gap to the
    previous event exceeds ``gap_seconds`` (a gap of exactly that continues).
    People are dealt over ``tasks`` tasks, each of which sorts its share; without it, over as many as the session's
    shuffles have, however large the shares become.
    """
    gap_us = gap_seconds * 1_000_000
    micros = F.unix_micros(F.col(ts))
    buckets = (
        events.select(F.col(person).alias("_p"), F.col(ts).alias("_t"), micros.alias("_us"))
        .groupBy("_p", F.floor(F.col("_us") / F.lit(gap_us)).alias("_b"))
        .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    if tasks:
        buckets = buckets.repartition(tasks, "_p")
    # All windows share one sort. A visit ends before the next one starts, the last one with the person's last event.
    person_rows = Window.partitionBy("_p")
    order = person_rows.orderBy("_b")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = buckets.select(
        "*",
        F.lag("_last").over(order).alias("_prev_last"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.max("_last").over(person_rows).alias("_end"),
        F.sum("_n").over(person_rows).alias("_all"),
    )
    gap = F.unix_micros("_first") - F.unix_micros("_prev_last")
    starts = placed.where(F.col("_prev_last").isNull() | (gap > F.lit(gap_us)))
    next_before = F.lead("_before").over(order)
    return starts.select(
        F.col("_p").alias(person),
        F.col("_first").alias("visit_start"),
        F.when(next_before.isNull(), F.col("_end")).otherwise(F.lead("_prev_last").over(order)).alias("visit_end"),
        (F.coalesce(next_before, "_all") - F.col("_before")).alias("events"),
    )
