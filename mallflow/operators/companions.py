"""People who were repeatedly at the same spot in the same minute, without comparing everybody at a spot with everybody.

Two people belong together if they share a set of so many spots in different minutes. Who has few shared spots lists all such
sets, and everybody with an equal set is linked to its smallest member: that joins the same people into groups as links
between all pairs would. A frequent visitor would have too many sets. There are few such people, so each is counted
against the others at their spots instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallflow.session import work_dir
from mallflow.sources.tables import write_parquet

# People with more shared spots than this are counted against others; below it they have at most 2,024 sets of three.
FEW_SPOTS = 24


def linked_people(spots: DataFrame, min_minutes: int = 3, few: int = FEW_SPOTS) -> DataFrame:
    """Links ``(a, b)`` that connect the same people as "together on at least ``min_minutes`` minutes" does.

    ``spots(customerId, minute, x, y)`` says who was where; repeated rows count once.
    """
    folder = work_dir(spots.sparkSession, "companions")
    spot = ["minute", "x", "y"]
    seen = write_parquet(spots.select("customerId", *spot).distinct(), f"{folder}/seen")
    # Where somebody was alone, nobody can be linked.
    shared = seen.join(seen.groupBy(*spot).agg(F.count("*").alias("people")).where("people > 1"), spot).drop("people")
    counts = shared.groupBy("customerId").agg(F.count("*").alias("spots")).where(F.col("spots") >= min_minutes)
    shared = write_parquet(shared.join(counts, "customerId"), f"{folder}/shared")

    one = shared.where(F.col("spots") <= few).select("customerId", F.struct(*spot).alias("next"))
    sets = one.select("customerId", F.array("next").alias("set"))
    for _ in range(min_minutes - 1):
        # Later minutes only, so each set comes up once and its minutes differ.
        sets = sets.join(one, "customerId").where(F.col("next.minute") > F.element_at("set", -1)["minute"])
        sets = sets.select("customerId", F.concat("set", F.array("next")).alias("set"))
    smallest = sets.groupBy("set").agg(F.min("customerId").alias("b"), F.count("*").alias("people")).where("people > 1")
    equal = sets.join(smallest, "set").select(F.col("customerId").alias("a"), "b")

    frequent = shared.where(F.col("spots") > few).select(F.col("customerId").alias("a"), *spot)
    met = frequent.join(shared.select(F.col("customerId").alias("b"), *spot), spot).where("a != b").select("a", "b", "minute").distinct()
    counted = met.groupBy("a", "b").agg(F.count("*").alias("minutes")).where(F.col("minutes") >= min_minutes).select("a", "b")
    return equal.union(counted).where("a != b").distinct()
