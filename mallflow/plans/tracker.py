"""Tracker-network readings: encoding as messages, publishing, coverage, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallflow.functions.messages import position_key, position_value, utf8
from mallflow.functions.time import utc_date
from mallflow.session import work_dir
from mallflow.sources import tables
from mallflow.sources.messages import FolderTopic, publish


def encode_readings(readings: DataFrame) -> DataFrame:
    """Position messages of readings: key = UTC reading time, value = 'id,x,y'."""
    return readings.select(
        position_key("observed_at").alias("key"),
        position_value("person_id", "x", "y").alias("value"),
    )


def encode_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every tracker reading as a position message."""
    return encode_readings(tables.readings(spark, folder))


def publish_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every reading to the position topic (a folder here) and read the topic back."""
    topic = FolderTopic(work_dir(spark, "position_topic"))
    publish(encode_readings(tables.readings(spark, folder)), topic)
    return topic.read(spark).select(utf8("key").alias("key"), utf8("value").alias("value"))


def tracker_reading_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per (person, x, y, time), keeping the smallest reading id."""
    r = tables.readings(spark, folder)
    return r.groupBy("person_id", "x", "y", "observed_at").agg(F.min("reading_id").alias("reading_id")).select(
        "reading_id", "person_id", "x", "y", "observed_at"
    )


def tracker_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: readings, distinct people, incomplete readings and off-grid readings."""
    r = tables.readings(spark, folder).dropDuplicates(["reading_id"])
    incomplete = F.col("person_id").isNull() | F.col("x").isNull() | F.col("y").isNull()
    off_grid = (~F.col("x").between(0, 199)) | (~F.col("y").between(0, 199))
    return r.groupBy(utc_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("person_id").alias("persons"),
        F.count(F.when(incomplete, 1)).alias("incomplete"),
        F.count(F.when(F.coalesce(off_grid, F.lit(False)), 1)).alias("outside_grid"),
    )


def reconcile(readings: DataFrame, messages: DataFrame) -> DataFrame:
    """(key, value) pairs whose count differs between the readings and the topic."""
    a = encode_readings(readings).groupBy("key", "value").agg(F.count(F.lit(1)).alias("in_readings"))
    b = messages.select(utf8("key").alias("key"), utf8("value").alias("value")).groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("in_topic")
    )
    cond = a["key"].eqNullSafe(b["key"]) & a["value"].eqNullSafe(b["value"])
    joined = a.join(b, cond, "full_outer").select(
        F.coalesce(a["key"], b["key"]).alias("key"),
        F.coalesce(a["value"], b["value"]).alias("value"),
        F.coalesce(F.col("in_readings"), F.lit(0)).alias("in_readings"),
        F.coalesce(F.col("in_topic"), F.lit(0)).alias("in_topic"),
    )
    return joined.where(F.col("in_readings") != F.col("in_topic"))


def readings_vs_messages_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose published message is missing from (or repeated in) the topic."""
    return reconcile(tables.readings(spark, folder), tables.messages(spark, folder))
