"""Profile-table queries: replay of the change feed, history, checks and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallflow.operators.bands import age_band, gender_group
from mallflow.operators.changes import apply_changes, changes_before, latest_changes, profile_versions
from mallflow.operators.profiles import category_sets, with_spend
from mallflow.operators.quality import validate_profile_rows
from mallflow.schemas import CHANGE_COLUMNS, PROFILE_COLUMNS
from mallflow.session import work_dir
from mallflow.sources import tables
from mallflow.sources.tables import write_parquet

AS_OF = "2026-03-16T00:00:00Z"


def upsert_profiles(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The profile table after the whole change feed, written to ``target`` or else to a new work folder."""
    merged = apply_changes(tables.profiles(spark, folder), tables.changes(spark, folder))
    return write_parquet(merged, target or work_dir(spark, "profiles_merged"))


def profiles_as_of(spark: SparkSession, folder: str, instant: str = AS_OF) -> DataFrame:
    """The profile table as it stood at ``instant`` (changes strictly before it applied)."""
    return apply_changes(tables.profiles(spark, folder), changes_before(tables.changes(spark, folder), instant))


def profile_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile version with its validity span, written as a history table."""
    history = profile_versions(tables.profiles(spark, folder), tables.changes(spark, folder))
    return write_parquet(history, work_dir(spark, "profile_history"))


def latest_change_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed compacted to each customer's last change."""
    return latest_changes(tables.changes(spark, folder)).select(*CHANGE_COLUMNS)


def category_changes_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose set of product categories differs after the change feed."""
    before_profiles = tables.profiles(spark, folder)
    after_profiles = apply_changes(before_profiles, tables.changes(spark, folder))
    before = category_sets(before_profiles, "before").withColumnRenamed("customerId", "_id_before")
    after = category_sets(after_profiles, "after").withColumnRenamed("customerId", "_id_after")
    empty = F.array().cast("array<string>")
    joined = before.join(after, F.col("_id_before").eqNullSafe(F.col("_id_after")), "full_outer").select(
        F.coalesce(F.col("_id_before"), F.col("_id_after")).alias("customerId"),
        F.coalesce(F.col("before"), empty).alias("before"),
        F.coalesce(F.col("after"), empty).alias("after"),
    )
    return joined.where(~F.col("before").eqNullSafe(F.col("after")))


def profile_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows by gender label and age band, with their mean estimated spend."""
    p = with_spend(tables.profiles(spark, folder))
    return p.groupBy(gender_group().alias("gender_group"), age_band().alias("age_band")).agg(
        F.count(F.lit(1)).alias("profiles"), F.avg("spend").alias("avg_spend")
    )


def duplicate_profile_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids (exact text) with two or more distinct profiles."""
    per_profile = tables.profiles(spark, folder).groupBy(*PROFILE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_profile.groupBy("customerId").agg(F.count(F.lit(1)).alias("profiles"), F.sum("n").alias("rows"))
    return per_id.where(F.col("profiles") >= 2)


def validate_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile row with the first reason it cannot be used, or 'ok'."""
    return validate_profile_rows(tables.profiles(spark, folder))


def split_profiles(profiles: DataFrame, clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write clean rows (whole-row repeats once) and the quarantine with reasons."""
    checked = validate_profile_rows(profiles)
    clean = checked.where(F.col("reason") == "ok").select(*PROFILE_COLUMNS).dropDuplicates()
    quarantine = checked.where(F.col("reason") != "ok")
    return write_parquet(clean, clean_path), write_parquet(quarantine, quarantine_path)


def quarantine_bad_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Clean profile rows; the rest are written to a quarantine table with their reason."""
    root = work_dir(spark, "profile_quality")
    clean, _ = split_profiles(tables.profiles(spark, folder), f"{root}/clean", f"{root}/quarantine")
    return clean
