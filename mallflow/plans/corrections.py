"""What customer data that changed, or had to go, means for messages of the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallflow.functions.time import utc_midnight
from mallflow.operators.changes import latest_changes, profile_versions, versions_in_force
from mallflow.operators.positions import fence_events, parse_positions
from mallflow.operators.profiles import category_sets, size_checked_join
from mallflow.schemas import MESSAGE_COLUMNS
from mallflow.session import work_dir
from mallflow.sources import tables
from mallflow.sources.archive import publish_version, read_version
from mallflow.sources.tables import write_parquet

RECORD = ["topic", "partition", "offset"]


def recommendation_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations published from a profile that had changed since the daily reload.

    Each in-fence record whose categories by the profiles of the last midnight differ from those by the profiles at its own
    send time, with both lists. Only a customer with a change between the two can be one, so the other messages are left
    out by a join with the changes before any profile is looked up.
    """
    changes = tables.changes(spark, folder)
    records = fence_events(tables.messages(spark, folder), keep=(*RECORD, "timestamp")).where(F.col("customerId").isNotNull())
    records = records.select(*RECORD, F.col("timestamp").alias("sent_ts"), "customerId", utc_midnight("timestamp").alias("midnight"))
    days = changes.select("customerId", utc_midnight("changed_at").alias("midnight"), "changed_at").groupBy("customerId", "midnight").agg(F.min("changed_at").alias("changed_at"))
    touched = records.join(days, ["customerId", "midnight"]).where("changed_at < sent_ts").drop("changed_at").dropDuplicates(RECORD)
    touched = write_parquet(touched, f"{work_dir(spark, 'corrections')}/touched")

    versions = profile_versions(tables.profiles(spark, folder), changes).join(changes.select("customerId").distinct(), "customerId", "left_semi")
    found = touched
    for name, instant in (("published", "midnight"), ("correct", "sent_ts")):
        in_force = versions_in_force(touched.select("customerId", *RECORD, instant).join(versions, "customerId"), instant)
        found = found.join(category_sets(in_force, name, keys=RECORD), RECORD, "left")
    none = F.array().cast("array<string>")
    lists = found.select(*RECORD, "sent_ts", "customerId", *[F.coalesce(c, none).alias(c) for c in ("published", "correct")])
    return lists.where(~F.col("published").eqNullSafe(F.col("correct")))


def without_people(messages: DataFrame, ids: DataFrame) -> DataFrame:
    """Messages of everybody but the people in ``ids(customerId)``, whose ids are compared as exact text; copies and messages without an id stay."""
    named = parse_positions(messages, MESSAGE_COLUMNS).select("customerId", *MESSAGE_COLUMNS)
    return size_checked_join(named, ids.select("customerId"), "left_anti").select(*MESSAGE_COLUMNS)


def erase_deleted_customers(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Rewrite the archive of position messages without the movements of deleted customers.

    A customer is deleted if the last change says so. The clean archive becomes the new version of ``archive``, or of a new
    work folder; readers see the former version until it is complete.
    """
    deleted = latest_changes(tables.changes(spark, folder)).where("op = 'delete'")
    target = archive or work_dir(spark, "message_archive")
    publish_version(without_people(tables.messages(spark, folder), deleted), target)
    return read_version(spark, target)
