"""Replaying the profile change feed onto the profile table.

Replaying changes in (changed_at, change_id) order leaves each changed id with
exactly the state of its last change: an insert or update replaces all rows of
the id by one row, a delete removes them. So the replay needs no sequential
loop: it is the last change per id (a struct-max aggregation, skew-safe) plus
the untouched ids' original rows (an anti-join). Late changes are placed by
their changed_at, and repeated change rows collapse by change_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallflow.operators.latest import pick_per_key
from mallflow.operators.profiles import broadcast_if_small
from mallflow.schemas import CHANGE_COLUMNS, PROFILE_COLUMNS

CHANGE_VALUES = ["op", "gender", "age", "income", "spendingScore"]


def unique_changes(changes: DataFrame) -> DataFrame:
    """The change feed with rows repeating a change_id counted once."""
    return changes.select(*CHANGE_COLUMNS).dropDuplicates(["change_id"])


def latest_changes(changes: DataFrame) -> DataFrame:
    """Last change of each customerId (largest changed_at, then change_id); deletes included."""
    picked = pick_per_key(
        unique_changes(changes), keys=["customerId"], order=["changed_at", "change_id"], payload=CHANGE_VALUES, largest=True
    )
    return picked.select(*CHANGE_COLUMNS)


def changes_before(changes: DataFrame, instant: str) -> DataFrame:
    """Changes that took effect strictly before ``instant`` (ISO text with offset)."""
    return changes.where(F.col("changed_at") < F.lit(instant).cast("timestamp"))


def apply_changes(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Profiles after applying the whole change feed by upsert and delete."""
    last = latest_changes(changes)
    touched = broadcast_if_small(last.select("customerId"))
    kept = profiles.select(*PROFILE_COLUMNS).join(touched, on="customerId", how="left_anti")
    upserts = last.where(F.col("op") != "delete").select(*PROFILE_COLUMNS)
    return kept.unionByName(upserts)


def profile_versions(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Every profile row that ever existed, with the span [valid_from, valid_to) it was in force.

    Rows of the original table have a null valid_from; a row still current has
    a null valid_to. A version ended by a change at its own instant keeps
    valid_from = valid_to. The per-id ordering runs over the change feed only,
    never over positions.
    """
    ordered = unique_changes(changes)
    by_id = Window.partitionBy("customerId").orderBy("changed_at", "change_id")
    ordered = ordered.withColumn("valid_to", F.lead("changed_at").over(by_id))
    first_change = ordered.groupBy("customerId").agg(F.min("changed_at").alias("valid_to"))
    initial = (
        profiles.select(*PROFILE_COLUMNS)
        .join(broadcast_if_small(first_change), on="customerId", how="left")
        .withColumn("valid_from", F.lit(None).cast("timestamp"))
    )
    changed = ordered.where(F.col("op") != "delete").select(*PROFILE_COLUMNS, F.col("changed_at").alias("valid_from"), "valid_to")
    return initial.select(*PROFILE_COLUMNS, "valid_from", "valid_to").unionByName(changed)


def versions_in_force(versions: DataFrame, instant_col: str) -> DataFrame:
    """Versions in force at the instant in ``instant_col`` (changes strictly before it applied)."""
    at = F.col(instant_col)
    return versions.where(
        (F.col("valid_from").isNull() | (F.col("valid_from") < at)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= at))
    )
