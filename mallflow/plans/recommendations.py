"""The recommendation job in batch: messages -> in-fence customers -> categories.

Plan shape: one scan of the position topic, a pipelined parse and fence filter,
an equi-join to profiles (broadcast when the profile side is small, otherwise
a shuffle join with adaptive skew splitting), and the rule as a projection.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timedelta, timezone

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallflow.functions.messages import json_object
from mallflow.functions.rules import register_product_category
from mallflow.functions.time import utc_date, utc_midnight
from mallflow.operators.changes import profile_versions
from mallflow.operators.positions import fence_events, filter_geofence, parse_positions, project_envelope
from mallflow.operators.profiles import MAX_BROADCAST_ROWS, broadcast_if_small, classify, join_profiles, profile_ids, size_checked_join, with_spend
from mallflow.schemas import ENRICHED_COLUMNS, POSITION_COLUMNS, PROFILE_COLUMNS, PROFILE_VALUES, RECOMMENDATION_COLUMNS
from mallflow.session import work_dir
from mallflow.sources import tables
from mallflow.sources.tables import write_parquet

# Envelope columns carried through the job when a query needs send time or order.
ENVELOPE = ("timestamp", "partition", "offset")


def recommend(
    messages: DataFrame, profiles: DataFrame, keep: Sequence[str] = (), max_broadcast_rows: int | None = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Recommendation rows (nine text columns, then ``keep``) of position messages."""
    return recommend_at(fence_events(messages, keep), profiles, keep, max_broadcast_rows)


def recommend_at(
    positions: DataFrame, profiles: DataFrame, keep: Sequence[str] = (), max_broadcast_rows: int | None = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Recommendation rows for every one of these positions whose customer has a profile.

    The category depends on the profile alone, so the rule runs once for each profile, before the join.
    """
    categories = classify(profiles.select(*PROFILE_COLUMNS))
    return size_checked_join(positions, categories, "inner", max_broadcast_rows).select(*RECOMMENDATION_COLUMNS, *keep)


def to_messages(recommendations: DataFrame) -> DataFrame:
    """Keyed output messages: key = customerId, value = JSON of the nine columns."""
    return recommendations.select(
        F.col("customerId").cast("string").alias("key"),
        json_object(RECOMMENDATION_COLUMNS).alias("value"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Published recommendation messages back into columns: key, then the nine members as text."""
    schema = ", ".join(f"{c} string" for c in RECOMMENDATION_COLUMNS)
    parsed = F.from_json(F.col("value").cast("string"), schema)
    return messages.select(F.col("key").cast("string").alias("key"), *[parsed[c].alias(c) for c in RECOMMENDATION_COLUMNS])


def recommend_as_of_midnight(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Recommendations where each message joins the profile versions in force at the
    last UTC midnight at or before its send time (changes before that midnight applied).

    ``versions`` is a profile history (valid_from, valid_to); the join is an
    equi-join on customerId with the validity test as a residual condition.
    """
    fence = fence_events(messages, keep=("timestamp",)).withColumn("_at", utc_midnight("timestamp"))
    v = broadcast_if_small(classify(versions).select("customerId", *PROFILE_VALUES, "productCategory", "valid_from", "valid_to"))
    in_force = (v["valid_from"].isNull() | (v["valid_from"] < fence["_at"])) & (v["valid_to"].isNull() | (v["valid_to"] >= fence["_at"]))
    joined = fence.join(v, (fence["customerId"] == v["customerId"]) & in_force, "inner")
    return joined.select(fence["customerId"], *RECOMMENDATION_COLUMNS[1:])


# ---------------------------------------------------------------- queries ---


def project_envelope_query(spark: SparkSession, folder: str) -> DataFrame:
    """Key and value of every position message."""
    return project_envelope(tables.messages(spark, folder))


def parse_positions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every position message as four text columns."""
    return parse_positions(tables.messages(spark, folder))


def filter_geofence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Positions strictly inside the mall's circle."""
    return filter_geofence(parse_positions(tables.messages(spark, folder)))


def join_profiles_query(spark: SparkSession, folder: str) -> DataFrame:
    """In-fence positions with the profile text of each matching profile row."""
    enriched = join_profiles(fence_events(tables.messages(spark, folder)), tables.profiles(spark, folder))
    return enriched.select(*ENRICHED_COLUMNS)


def classify_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """In-fence customer positions, each with its product category."""
    return recommend(tables.messages(spark, folder), tables.profiles(spark, folder))


def sql_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """The categories through view ``finalCustomers`` and SQL function ``productCategory``."""
    join_profiles_query(spark, folder).createOrReplaceTempView("finalCustomers")
    fn = register_product_category(spark)
    return spark.sql(f"SELECT *, {fn}(gender, age, income, spendingScore) AS productCategory FROM finalCustomers")


def encode_json_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations as keyed JSON messages."""
    return to_messages(classify_product_category(spark, folder))


def estimate_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile row with its estimated annual spend."""
    return with_spend(tables.profiles(spark, folder))


def category_by_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile row with spend and product category, without any position."""
    return classify(with_spend(tables.profiles(spark, folder)))


def batch_recommendations(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """All recommendations over the whole position table, written to ``target`` or else to a new work folder."""
    out = recommend(tables.messages(spark, folder), tables.profiles(spark, folder))
    return write_parquet(out, target or work_dir(spark, "batch_recommendations"))


def unmatched_positions(spark: SparkSession, folder: str) -> DataFrame:
    """In-fence positions of people with no profile row (null ids included)."""
    fence = fence_events(tables.messages(spark, folder))
    ids = profile_ids(tables.profiles(spark, folder))
    return size_checked_join(fence, ids, "left_anti").select(*POSITION_COLUMNS)


def clean_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations with repeated messages and profile rows counted once, null categories withheld."""
    messages = tables.messages(spark, folder).dropDuplicates(["key", "value"])
    profiles = tables.profiles(spark, folder).dropDuplicates()
    return recommend(messages, profiles).where(F.col("productCategory").isNotNull())


def recommendations_partitioned_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Recommendation messages partitioned by send date and category, in ``target`` or else a new work folder."""
    recs = recommend(tables.messages(spark, folder), tables.profiles(spark, folder), keep=("timestamp",))
    export = recs.select(
        utc_date("timestamp").alias("send_date"),
        "productCategory",
        F.col("customerId").alias("key"),
        json_object(RECOMMENDATION_COLUMNS).alias("value"),
    )
    path = target or work_dir(spark, "recommendations_export")
    # Rows of one folder meet in few tasks, so it gets few files; large folders are split again at run time.
    export.hint("rebalance", "send_date", "productCategory").write.partitionBy("send_date", "productCategory").parquet(path)
    return spark.read.parquet(path).select("send_date", "productCategory", "key", "value")


def backfill(
    messages: DataFrame,
    profiles: DataFrame,
    target: str,
    start: str,
    end: str,
) -> None:
    """Recompute recommendations of messages sent in [start, end) into ``target``.

    ``start`` and ``end`` are UTC midnights, as ISO instants with an offset. Every run writes its rows, then the
    list of days that it has covered; ``read_backfilled`` takes each day from the last run that covered it. So a
    rerun leaves one copy, a day without rows becomes empty, other days keep their rows, and a run that breaks
    off changes nothing.
    """
    first, last = (datetime.fromisoformat(x).astimezone(timezone.utc) for x in (start, end))
    if any((x.hour, x.minute, x.second, x.microsecond) != (0, 0, 0, 0) for x in (first, last)):
        raise ValueError(f"a backfill covers whole UTC days, not {start} to {end}")
    in_range = messages.where((F.col("timestamp") >= F.lit(start).cast("timestamp")) & (F.col("timestamp") < F.lit(end).cast("timestamp")))
    recs = recommend(in_range, profiles, keep=("timestamp",))
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    recs.withColumn("send_date", utc_date("timestamp")).drop("timestamp").write.parquet(f"{target}/rows/run={run}")
    days = [((first + timedelta(days=i)).date(), run) for i in range((last - first).days)]
    messages.sparkSession.createDataFrame(days, "send_date date, run string").coalesce(1).write.mode("append").parquet(f"{target}/days")


def read_backfilled(spark: SparkSession, target: str) -> DataFrame:
    """The recommendations in ``target`` with their ``send_date``, each day from the last backfill that covered it."""
    newest = spark.read.parquet(f"{target}/days").groupBy("send_date").agg(F.max("run").alias("run"))
    return spark.read.parquet(f"{target}/rows").join(F.broadcast(newest), ["send_date", "run"], "left_semi").select(*RECOMMENDATION_COLUMNS, "send_date")


BACKFILL_START = "2026-03-09T00:00:00Z"
BACKFILL_END = "2026-03-16T00:00:00Z"


def backfill_recommendations_range(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations of the messages sent in one week, written by an idempotent backfill."""
    target = work_dir(spark, "backfill")
    backfill(tables.messages(spark, folder), tables.profiles(spark, folder), target, BACKFILL_START, BACKFILL_END)
    return read_backfilled(spark, target).select(*RECOMMENDATION_COLUMNS)


def batch_refresh_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """In one batch, the recommendations the daily-refreshed stream publishes, as a result table.

    The profile history is written first, so it is computed once and the
    join's size check counts a stored table.
    """
    root = work_dir(spark, "batch_refresh_recommendations")
    versions = write_parquet(profile_versions(tables.profiles(spark, folder), tables.changes(spark, folder)), f"{root}/history")
    out = recommend_as_of_midnight(tables.messages(spark, folder), versions)
    return write_parquet(out, f"{root}/recommendations")
