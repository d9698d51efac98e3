"""Footfall, category and message-log reports.

All counts are grouped aggregations with map-side partial aggregation; distinct
counts are planned by Spark as a two-level aggregation. Per-person "first" and
"last" rows use struct min/max (see :mod:`mallflow.operators.latest`), never a
window over one person's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallflow.functions.time import MICROS_PER_DAY, parse_client_time, seconds_between, utc_date, utc_hour, utc_minute
from mallflow.operators.bands import age_band
from mallflow.operators.latest import pick_per_key
from mallflow.operators.positions import MALL, coordinates, fence_events, inside, parse_positions, readable_finite, squared_distance, with_distance
from mallflow.operators.profiles import classify, profile_ids, size_checked_join, with_spend
from mallflow.plans.recommendations import ENVELOPE, recommend
from mallflow.schemas import RECOMMENDATION_COLUMNS
from mallflow.sources import tables


def _fence(spark: SparkSession, folder: str) -> DataFrame:
    """In-fence events with send time (sent_ts), partition and offset."""
    return fence_events(tables.messages(spark, folder), keep=ENVELOPE).withColumnRenamed("timestamp", "sent_ts")


def _recs(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations with send time (sent_ts), partition and offset."""
    recs = recommend(tables.messages(spark, folder), tables.profiles(spark, folder), keep=ENVELOPE)
    return recs.withColumnRenamed("timestamp", "sent_ts")


# ------------------------------------------------------------ categories ---


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations and distinct customers per product category (null a group)."""
    return _recs(spark, folder).groupBy("productCategory").agg(
        F.count(F.lit(1)).alias("recommendations"), F.countDistinct("customerId").alias("customers")
    )


def hourly_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations per UTC send hour and product category."""
    return (
        _recs(spark, folder)
        .groupBy(utc_hour("sent_ts").alias("hour"), "productCategory")
        .agg(F.count(F.lit(1)).alias("recommendations"))
    )


def category_mix_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations per age band and category, with the share within the band."""
    counts = (
        _recs(spark, folder)
        .groupBy(age_band("age").alias("age_band"), "productCategory")
        .agg(F.count(F.lit(1)).alias("recommendations"))
    )
    # At most 4 bands x 7 categories rows reach this window.
    band_total = F.sum("recommendations").over(Window.partitionBy("age_band"))
    return counts.withColumn("share", F.col("recommendations") / band_total)


def spend_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations by estimated-spend band of ten (null spend its own band)."""
    recs = with_spend(_recs(spark, folder))
    # Truncating division toward zero, then back to the band's lower edge.
    band = (F.call_function("div", F.col("spend"), F.lit(10)) * 10).alias("band")
    return recs.groupBy(band).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("customerId").alias("customers"))


def visit_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers visited on exactly n distinct UTC days, for each n."""
    days = (
        _recs(spark, folder)
        .select("customerId", utc_date("sent_ts").alias("day"))
        .groupBy("customerId")
        .agg(F.countDistinct("day").alias("days"))
    )
    return days.groupBy("days").agg(F.count(F.lit(1)).alias("customers"))


def first_recommendation_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """At most one recommendation per customer and UTC day: the first sent."""
    recs = _recs(spark, folder).withColumn("day", utc_date("sent_ts"))
    picked = pick_per_key(
        recs,
        keys=["customerId", "day"],
        order=["sent_ts", "partition", "offset", "gender", "age", "income", "spendingScore", "productCategory"],
        payload=["xCoordinate", "yCoordinate", "clientTimestamp"],
    )
    return picked.select("day", *RECOMMENDATION_COLUMNS)


def customer_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Latest in-fence recommendation row of each customer with a profile."""
    recs = _recs(spark, folder)
    # A message matching two profiles yields two rows; keep its smallest category.
    per_message = recs.groupBy("customerId", "sent_ts", "partition", "offset", "xCoordinate", "yCoordinate", "clientTimestamp").agg(
        F.min("productCategory").alias("productCategory")
    )
    picked = pick_per_key(
        per_message,
        keys=["customerId"],
        order=["sent_ts", "partition", "offset"],
        payload=["xCoordinate", "yCoordinate", "clientTimestamp", "productCategory"],
        largest=True,
    )
    return picked.select("customerId", "sent_ts", "xCoordinate", "yCoordinate", "clientTimestamp", "productCategory")


def sample_recommendations_by_category(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each recommendation drawn independently with probability ``fraction``.

    Independent draws give every category (null included) its own binomial
    sample, so the sample is stratified without knowing the categories.
    """
    recs = recommend(tables.messages(spark, folder), tables.profiles(spark, folder))
    return recs.where(F.rand(seed) < F.lit(fraction))


# --------------------------------------------------------------- footfall ---


def footfall_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC send hour: in-fence events, distinct people, distinct people with a profile.

    Events are first reduced to one row per (hour, person) -- a hash
    aggregation combined on every mapper. Only those rows are joined to the
    profile ids, and the hour totals are counted from them.
    """
    fence = _fence(spark, folder)
    ids = profile_ids(tables.profiles(spark, folder)).withColumn("_has_profile", F.lit(True))
    per_person = fence.groupBy(utc_hour("sent_ts").alias("hour"), "customerId").agg(F.count(F.lit(1)).alias("n"))
    return size_checked_join(per_person, ids, "left").groupBy("hour").agg(
        F.sum("n").alias("events"),
        F.count("customerId").alias("persons"),
        F.count(F.when(F.col("_has_profile"), F.col("customerId"))).alias("customers"),
    )


def distinct_visitors_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct people (id text) in the fence per UTC send date."""
    return _fence(spark, folder).groupBy(utc_date("sent_ts").alias("day")).agg(F.countDistinct("customerId").alias("visitors"))


def approx_distinct_visitors_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct people per UTC day (relative error ``rsd``)."""
    return _fence(spark, folder).groupBy(utc_date("sent_ts").alias("day")).agg(
        F.approx_count_distinct("customerId", rsd).alias("visitors")
    )


def top_visitors(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` people with the most in-fence events, ties by id text.

    The sort with limit is a per-partition top-n merged on one task, so only
    n rows per partition move; the rank window then sees at most n rows.
    """
    counts = _fence(spark, folder).where(F.col("customerId").isNotNull()).groupBy("customerId").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("customerId").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("customerId").asc()))
    return top.select(rank.cast("int").alias("rank"), "customerId", "events")


def approx_top_visitors(spark: SparkSession, folder: str, support: float = 0.0075) -> DataFrame:
    """Heavy hitters: people whose in-fence events exceed ``support`` of all events.

    Counts come from a map-side-combined aggregation, so they are exact; the
    threshold lies between the 0.5% that must be left out and the 1% that must
    be returned. The per-person counts are cached and the total is summed
    from them, so the messages are scanned once.
    """
    events = _fence(spark, folder).where(F.col("customerId").isNotNull())
    counts = events.groupBy("customerId").agg(F.count(F.lit(1)).alias("events")).persist()
    total = counts.agg(F.sum("events")).first()[0] or 0
    return counts.where(F.col("events") > F.lit(support * total))


def heatmap_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Readable, finite positions per 10x10 grid cell, in the fence or not; cells beyond 64 bits are null."""
    pos = readable_finite(parse_positions(tables.messages(spark, folder)))
    return pos.groupBy(
        F.try_multiply(F.floor(F.col("x") / 10), F.lit(10)).alias("cell_x"),
        F.try_multiply(F.floor(F.col("y") / 10), F.lit(10)).alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("positions"), F.countDistinct("customerId").alias("persons"))


def distance_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """In-fence events and people by distance from the centre in bands of ten."""
    fence = with_distance(_fence(spark, folder))
    band = (F.floor(F.col("distance") / 10) * 10).cast("int").alias("band")
    return fence.groupBy(band).agg(F.count(F.lit(1)).alias("events"), F.countDistinct("customerId").alias("persons"))


def approx_distance_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of in-fence distance."""
    probs = [0.5, 0.9, 0.99]
    fence = with_distance(_fence(spark, folder))
    q = fence.agg(F.percentile_approx("distance", probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("distance"))
    return q.select(F.explode(pairs).alias("r")).select(F.col("r.p").alias("p"), F.col("r.distance").alias("distance"))


RADII = (25, 50, 75, 100, 125)


def geofence_radius_sweep(spark: SparkSession, folder: str, radii: tuple[int, ...] = RADII) -> DataFrame:
    """Positions and people strictly inside circles of several radii around the mall."""
    pos = parse_positions(tables.messages(spark, folder))
    x, y = coordinates(pos)
    d2 = squared_distance(x, y, MALL)
    # One row per person with a count for each radius, then one row in all, which becomes a row per radius.
    inside = [F.count_if(d2 < r * r).alias(f"in_{r}") for r in radii]
    people = pos.groupBy("customerId").agg(*inside)
    rows = [
        F.struct(
            F.lit(r).alias("radius"),
            F.coalesce(F.sum(f"in_{r}"), F.lit(0)).alias("inside"),
            F.count_if((F.col(f"in_{r}") > 0) & F.col("customerId").isNotNull()).alias("persons"),
        )
        for r in radii
    ]
    return people.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def first_visit_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """First in-fence send time of each person, with its partition and offset."""
    fence = _fence(spark, folder).where(F.col("customerId").isNotNull())
    picked = pick_per_key(fence, keys=["customerId"], order=["sent_ts", "partition", "offset"], payload=[])
    return picked.select(
        "customerId",
        F.col("sent_ts").alias("first_sent"),
        F.col("partition").alias("first_partition"),
        F.col("offset").alias("first_offset"),
    )


def recommendation_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC send day, how messages become recommendations.

    messages -> readable (both coordinates readable) -> in_fence ->
    matched (in-fence messages whose id has a profile) -> recommendations
    (rows published: one per matching profile row) -> null_category (rows
    whose profile lacks a number the rule needs). Profile rows are first
    reduced to per-id counts, so each message is joined to at most one row and
    the messages are scanned once.
    """
    prof = classify(tables.profiles(spark, folder)).where(F.col("customerId").isNotNull())
    per_id = prof.groupBy("customerId").agg(
        F.count(F.lit(1)).alias("_profiles"), F.count(F.when(F.col("productCategory").isNull(), 1)).alias("_nulls")
    )
    pos = parse_positions(tables.messages(spark, folder), keep=("timestamp",))
    x, y = coordinates(pos)
    flagged = pos.select(
        "customerId",
        utc_date("timestamp").alias("day"),
        (x.isNotNull() & y.isNotNull()).alias("_readable"),
        inside(x, y, MALL).alias("_in"),
    )
    flagged = size_checked_join(flagged, per_id, "left")
    in_fence = F.col("_in")
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_readable"), 1)).alias("readable"),
        F.count(F.when(in_fence, 1)).alias("in_fence"),
        F.count(F.when(in_fence & F.col("_profiles").isNotNull(), 1)).alias("matched"),
        F.coalesce(F.sum(F.when(in_fence, F.col("_profiles"))), F.lit(0)).cast("bigint").alias("recommendations"),
        F.coalesce(F.sum(F.when(in_fence, F.col("_nulls"))), F.lit(0)).cast("bigint").alias("null_category"),
    )


# ------------------------------------------------------------ message log ---


def client_timestamps(messages: DataFrame) -> DataFrame:
    """partition, offset, client_ts (reading time named by the key) and sent_ts."""
    return messages.select(
        "partition",
        "offset",
        parse_client_time(F.col("key").cast("string")).alias("client_ts"),
        F.col("timestamp").alias("sent_ts"),
    )


def parse_client_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's key read as the client's reading time in UTC."""
    return client_timestamps(tables.messages(spark, folder))


LATE_AFTER_SECONDS = 600


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC send hour: messages, unreadable keys, late (>10 min) and ahead-of-send readings."""
    ts = client_timestamps(tables.messages(spark, folder)).withColumn("lag", seconds_between("sent_ts", "client_ts"))
    return ts.groupBy(utc_hour("sent_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("client_ts").isNull(), 1)).alias("unreadable"),
        F.count(F.when(F.col("lag") > LATE_AFTER_SECONDS, 1)).alias("late"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("ahead"),
        F.max("lag").cast("bigint").alias("max_lag_seconds"),
    )


def approx_client_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 95th and 99.9th percentile of send lag per UTC day."""
    probs = [0.5, 0.95, 0.999]
    ts = client_timestamps(tables.messages(spark, folder)).where(F.col("client_ts").isNotNull())
    ts = ts.select(utc_date("sent_ts").alias("day"), seconds_between("sent_ts", "client_ts").alias("lag"))
    q = ts.groupBy("day").agg(F.percentile_approx("lag", probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("lag_seconds"))
    return q.select("day", F.explode(pairs).alias("r")).select("day", F.col("r.p").alias("p"), F.col("r.lag_seconds").alias("lag_seconds"))


def partition_throughput_minutely(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per log partition and UTC minute, with the offset range (copies once)."""
    log = tables.messages(spark, folder).dropDuplicates(["topic", "partition", "offset"])
    return log.groupBy("partition", utc_minute("timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")
    )


# Offsets in a block, as a power of two: at most so many are held together.
BLOCK_BITS = 14


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Maximal runs of offsets missing inside each partition's present range.

    Offsets are grouped into blocks, whose inner gaps are found at once. Only the gaps and both ends of each
    block move on, to be compared with the next block of the partition.
    """
    present = messages.where("partition IS NOT NULL AND offset IS NOT NULL")
    blocks = present.groupBy("partition", F.shiftright("offset", BLOCK_BITS).alias("block")).agg(F.sort_array(F.collect_set("offset")).alias("offsets"))

    def between(before: Column, after: Column) -> Column:
        return F.struct((before + 1).alias("first_missing"), (after - 1).alias("last_missing"))

    found = F.zip_with("offsets", F.slice("offsets", 2, F.size("offsets")), between)
    ends = blocks.select(
        "partition",
        "block",
        F.filter(found, lambda gap: gap.first_missing <= gap.last_missing).alias("inner"),
        F.get("offsets", F.lit(0)).alias("lowest"),
        F.element_at("offsets", -1).alias("highest"),
    )
    following = F.lead("lowest").over(Window.partitionBy("partition").orderBy("block"))
    gaps = ends.withColumn("following", following).select("partition", F.inline(F.concat("inner", F.array(between(F.col("highest"), F.col("following"))))))
    gaps = gaps.where("first_missing <= last_missing")
    return gaps.select("partition", "first_missing", "last_missing", (F.col("last_missing") - F.col("first_missing") + 1).alias("missing"))


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets missing from each partition of the position topic."""
    return offset_gaps(tables.messages(spark, folder))


def visitor_retention_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the people first seen in one week come back in each later week.

    Weeks start on Monday 00:00 UTC. A person's weeks are one small set, so first week and later ones need one shuffle.
    """
    fence = fence_events(tables.messages(spark, folder), keep=("timestamp",)).where(F.col("customerId").isNotNull())
    # 1970-01-05 was the first Monday.
    week = F.floor((F.unix_micros("timestamp") / MICROS_PER_DAY - 4) / 7).cast("int")
    people = fence.groupBy("customerId").agg(F.collect_set(week).alias("weeks"))
    first = F.array_min("weeks")
    seen = people.select(first.alias("cohort"), F.explode(F.transform("weeks", lambda w: w - F.array_min("weeks"))).alias("weeks_later"))
    counts = seen.groupBy("cohort", "weeks_later").agg(F.count("*").alias("visitors"))
    sizes = counts.where("weeks_later = 0").select("cohort", F.col("visitors").alias("size"))
    return counts.join(F.broadcast(sizes), "cohort").select(
        F.date_from_unix_date(F.col("cohort") * 7 + 4).alias("cohort_week"), "weeks_later", "visitors", (F.col("visitors") / F.col("size")).alias("share")
    )
