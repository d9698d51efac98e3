"""How many visits overlap at the same time.

A sweep counts arrivals up and departures down in the order of time. Sorting a whole day in one task would not scale, so
the day is cut into blocks: the sum of each block's changes says how many visits are under way when the next one begins, and
every block is then swept by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallflow.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE


def daily_peaks(visits: DataFrame, block_micros: int = MICROS_PER_MINUTE) -> DataFrame:
    """The largest number of overlapping visits on each UTC date, and the earliest instant with that number.

    ``visits(visit_start, visit_end)`` last from start to end, both included; one that runs past midnight counts on each
    date that it touches. Returns ``(day, peak, peak_at)`` for dates with a visit.
    """
    first, last = F.unix_micros("visit_start"), F.unix_micros("visit_end")
    day = F.explode(F.sequence(F.floor(first / MICROS_PER_DAY), F.floor(last / MICROS_PER_DAY)))
    parts = visits.select(first.alias("first"), last.alias("last"), day.alias("day"))
    begin, end = F.col("day") * MICROS_PER_DAY, (F.col("day") + 1) * MICROS_PER_DAY
    arrival = F.struct(F.greatest("first", begin).alias("at"), F.lit(1).alias("change"))
    departure = F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("change"))
    moves = parts.select("day", end.alias("end"), F.inline(F.array(arrival, departure))).where("at < end")

    # Arrivals and departures of one instant are added up before they move.
    block = F.floor(F.col("at") / block_micros).alias("block")
    changes = moves.groupBy("day", block, "at").agg(F.sum("change").alias("change"))
    before = Window.partitionBy("day").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    present = changes.groupBy("day", "block").agg(F.sum("change").alias("total")).select("day", "block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("present"))
    within = Window.partitionBy("day", "block").orderBy("at")
    swept = changes.withColumn("within", F.sum("change").over(within)).join(present, ["day", "block"])
    # The earliest instant of each number first: whole numbers are reduced in place, while structs would be sorted.
    reached = swept.groupBy("day", (F.col("present") + F.col("within")).alias("peak")).agg(F.min("at").alias("at"))
    best = reached.groupBy("day").agg(F.max(F.struct("peak", (-F.col("at")).alias("earliest"))).alias("best"))
    return best.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "best.peak", F.timestamp_micros(-F.col("best.earliest")).alias("peak_at"))
