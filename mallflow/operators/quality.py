"""Data-quality checks: why a message or a profile row cannot be used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallflow.functions.messages import utf8
from mallflow.functions.numbers import DIGITS_ONLY, is_integer, read_decimal
from mallflow.functions.time import parse_client_time

# Reasons, in the order they are tested.
MESSAGE_REASONS = ["null_value", "missing_field", "bad_coordinate", "bad_timestamp", "ok"]
PROFILE_REASONS = ["bad_id", "bad_income", "bad_score", "bad_age", "bad_gender", "ok"]


def message_reason(key: Column, value: Column) -> Column:
    """First failing check of a message (binary key and value), or 'ok'."""
    text = utf8(value)
    parts = F.split(text, ",", -1)
    return (
        F.when(value.isNull(), "null_value")
        .when(F.size(parts) < 3, "missing_field")
        .when(read_decimal(F.get(parts, 1)).isNull() | read_decimal(F.get(parts, 2)).isNull(), "bad_coordinate")
        .when(parse_client_time(utf8(key)).isNull(), "bad_timestamp")
        .otherwise("ok")
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """partition, offset, key and value as text, and the reason of every message."""
    return messages.select(
        "partition",
        "offset",
        utf8("key").alias("key"),
        utf8("value").alias("value"),
        message_reason(F.col("key"), F.col("value")).alias("reason"),
    )


def profile_reason() -> Column:
    """First failing check of a profile row, or 'ok'."""
    cid = F.col("customerId")
    return (
        F.when(cid.isNull() | ~cid.rlike(DIGITS_ONLY), "bad_id")
        .when(~is_integer("income"), "bad_income")
        .when(~is_integer("spendingScore"), "bad_score")
        .when(~is_integer("age"), "bad_age")
        .when(~F.coalesce(F.col("gender").isin("Male", "Female"), F.lit(False)), "bad_gender")
        .otherwise("ok")
    )


def validate_profile_rows(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("reason", profile_reason())
