"""Joining positions to profiles and applying the category rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallflow.functions.rules import DEFAULT_RULE, CategoryRule, estimated_spend, product_category
from mallflow.schemas import PROFILE_COLUMNS

# Largest profile side that is shipped whole to every executor. Beyond it the
# join is a shuffle join: adaptive execution splits a hot customer's partition
# in batch, and a salt spreads it where adaptive execution does not run.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    Only the small side is counted, by all of its tasks.
    """
    if max_rows <= 0:
        return df
    return F.broadcast(df) if df.count() <= max_rows else df


# Salt buckets for a shuffle join where adaptive skew splitting is unavailable
# (streaming micro-batches, or adaptive execution turned off).
SALT_BUCKETS = 16


def _adaptive_skew_join(df: DataFrame) -> bool:
    conf = df.sparkSession.conf
    on = conf.get("spark.sql.adaptive.enabled", "true") == "true" and conf.get("spark.sql.adaptive.skewJoin.enabled", "true") == "true"
    return on and not df.isStreaming


def salted_join(left: DataFrame, right: DataFrame, how: str = "inner", buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join on customerId with each id's rows spread over ``buckets`` salts.

    A left row's salt is a hash of its own columns, so it is the same on every
    retry; each right row is repeated once per salt, so every left row still
    meets each of its matches exactly once (inner, left, left_anti alike). A
    hot customer's rows then land in ``buckets`` partitions instead of one, at
    the cost of shuffling the right side ``buckets`` times.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(buckets)).cast("int")
    copies = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return left.withColumn("_salt", salt).join(copies, on=["customerId", "_salt"], how=how).drop("_salt")


def size_checked_join(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    max_broadcast_rows: int | None = MAX_BROADCAST_ROWS,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join the large ``left`` to a profile-side ``right`` on customerId.

    ``right`` is broadcast when it has at most ``max_broadcast_rows`` rows.
    Otherwise the join is a shuffle join, which adaptive execution splits at
    run time when one customer is hot; where that is unavailable (streams, or
    adaptive execution off) the join is salted over ``salt_buckets``. With
    ``max_broadcast_rows=None`` the caller has already run the check (for
    example once per stream rather than once per micro-batch).
    """
    if max_broadcast_rows is None:
        return left.join(right, on="customerId", how=how)
    side = broadcast_if_small(right, max_broadcast_rows)
    if side is not right or _adaptive_skew_join(left) or salt_buckets <= 1:
        return left.join(side, on="customerId", how=how)
    return salted_join(left, right, how, salt_buckets)


def join_profiles(
    positions: DataFrame,
    profiles: DataFrame,
    max_broadcast_rows: int | None = MAX_BROADCAST_ROWS,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Inner equi-join on customerId text exactly (case, spaces, leading zeros matter).

    Each matching profile row gives one output row, so repeated profiles repeat
    rows; positions without a profile, or with a null id, are dropped. Output:
    the position columns (and any carried columns), then gender, age, income
    and spendingScore as text. Strategy as in :func:`size_checked_join`.
    """
    return size_checked_join(positions, profiles.select(*PROFILE_COLUMNS), "inner", max_broadcast_rows, salt_buckets)


def classify(enriched: DataFrame, rule: CategoryRule = DEFAULT_RULE) -> DataFrame:
    """Adds productCategory by the rule of :mod:`mallflow.functions.rules`."""
    return enriched.withColumn("productCategory", product_category(rule=rule))


def category_sets(profiles: DataFrame, name: str, keys: Sequence[str] = ("customerId",)) -> DataFrame:
    """The distinct categories of all profile rows with the same ``keys``, in byte order and null last, as column ``name``."""
    agg = classify(profiles).groupBy(*keys).agg(
        F.array_sort(F.collect_set("productCategory")).alias("_set"), F.max(F.col("productCategory").isNull()).alias("_has_null")
    )
    value = F.when(F.col("_has_null"), F.concat("_set", F.array(F.lit(None).cast("string")))).otherwise(F.col("_set"))
    return agg.select(*keys, value.alias(name))


def with_spend(profiles: DataFrame) -> DataFrame:
    """Adds spend = income * spendingScore / 100 (BIGINT, truncated; null when unreadable)."""
    return profiles.withColumn("spend", estimated_spend())


def profile_ids(profiles: DataFrame) -> DataFrame:
    """Distinct customer ids that have a profile row."""
    return profiles.select("customerId").where(F.col("customerId").isNotNull()).distinct()
