"""Message-log hygiene: validation, quarantine and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mallflow.operators.latest import pick_per_key
from mallflow.operators.quality import validate_messages
from mallflow.schemas import MESSAGE_COLUMNS
from mallflow.session import work_dir
from mallflow.sources import tables


def validate_position_messages(spark: SparkSession, folder: str) -> DataFrame:
    """partition, offset and the first reason each message is unusable (or 'ok')."""
    return validate_messages(tables.messages(spark, folder)).select("partition", "offset", "reason")


def split_messages(messages: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write usable rows and the quarantine in one pass; every input row lands in exactly one.

    ``path`` holds a folder for each, ``usable=true`` and ``usable=false``.
    """
    checked = validate_messages(messages)
    checked.withColumn("usable", F.col("reason") == "ok").write.partitionBy("usable").parquet(path)
    written = messages.sparkSession.read.schema(T.StructType(checked.schema.fields + [T.StructField("usable", T.BooleanType())])).parquet(path)
    return written.where("usable").select(*checked.columns), written.where("NOT usable").select(*checked.columns)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of unusable messages; usable rows go to their own table."""
    _, quarantine = split_messages(tables.messages(spark, folder), work_dir(spark, "message_quality"))
    return quarantine


def dedupe_log(messages: DataFrame) -> DataFrame:
    """One row per distinct (key, value): the earliest by timestamp, partition, offset."""
    picked = pick_per_key(
        messages,
        keys=["key", "value"],
        order=["timestamp", "partition", "offset"],
        payload=["topic", "timestampType"],
    )
    return picked.select(*MESSAGE_COLUMNS)


def dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Position messages with repeats (equal key and value bytes) removed."""
    return dedupe_log(tables.messages(spark, folder))
