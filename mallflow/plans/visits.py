"""Visits: in-fence events of a person cut by thirty-minute gaps, by client time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallflow.functions.time import parse_client_time, seconds_between, utc_date, utc_minute
from mallflow.operators.companions import linked_people
from mallflow.operators.components import connected_components
from mallflow.operators.occupancy import daily_peaks
from mallflow.operators.positions import coordinates, fence_events, parse_positions
from mallflow.operators.sessions import visits
from mallflow.sources import tables


# Repeats are looked for among so many messages at a time. Messages are short and compress well, so tasks cut by bytes
# would hold many millions.
MESSAGES_PER_TASK = 100_000
# Visits are cut by sorting each person's events; a task sorts the people behind about so many messages.
MESSAGES_PER_SORT = 400_000


def visit_events(messages: DataFrame, per_task: int = MESSAGES_PER_TASK) -> DataFrame:
    """In-fence events with a readable client time and an id; (key, value) repeats once."""
    return _unique_events(messages, math.ceil(messages.count() / per_task) or 1)


def _unique_events(messages: DataFrame, tasks: int) -> DataFrame:
    fence = fence_events(messages, keep=("key", "value")).withColumn("client_ts", parse_client_time("clientTimestamp"))
    fence = fence.where(F.col("client_ts").isNotNull() & F.col("customerId").isNotNull())
    unique = fence.select("key", "value").repartition(tasks, "key", "value").dropDuplicates(["key", "value"])
    return parse_positions(unique).withColumn("client_ts", parse_client_time("clientTimestamp"))


def message_visits(messages: DataFrame, per_task: int = MESSAGES_PER_TASK, per_sort: int = MESSAGES_PER_SORT) -> DataFrame:
    """Each person's visits, cut in tasks whose size does not depend on the number of messages."""
    count = messages.count()
    events = _unique_events(messages, math.ceil(count / per_task) or 1)
    return visits(events, "customerId", "client_ts", tasks=math.ceil(count / per_sort) or 1)


def visit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's visits: first and last client time and number of events."""
    return message_visits(tables.messages(spark, folder))


def dwell_time_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and total time in the mall per person and UTC day of the visit's start."""
    v = message_visits(tables.messages(spark, folder))
    return v.groupBy("customerId", utc_date("visit_start").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum(seconds_between("visit_end", "visit_start")).alias("dwell_seconds")
    )


def peak_occupancy_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The largest number of people in the mall at the same time, per UTC day, and when it was first reached."""
    return daily_peaks(visit_sessions(spark, folder))


def companion_groups(spark: SparkSession, folder: str, min_minutes: int = 3) -> DataFrame:
    """Groups of people who were at the same spot in the same minute, on at least ``min_minutes`` minutes.

    Each person in a group of two or more, with the group's smallest id and its size.
    """
    events = visit_events(tables.messages(spark, folder))
    x, y = coordinates(events)
    spots = events.select("customerId", utc_minute("client_ts").alias("minute"), x.alias("x"), y.alias("y"))
    members = connected_components(linked_people(spots, min_minutes))
    sizes = members.groupBy("component").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "component").select(F.col("node").alias("customerId"), F.col("component").alias("group_id"), "group_size")
