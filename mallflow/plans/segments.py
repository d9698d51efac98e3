"""Customer segments by income and spending score, and their category mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mallflow.functions.numbers import read_integer
from mallflow.operators.kmeans import nearest_centre, kmeans, with_centres
from mallflow.plans.recommendations import recommend
from mallflow.sources import tables

SEGMENTS = 5


def segment_points(profiles: DataFrame) -> DataFrame:
    """Profile rows with integer income and score in 1..1000, as numbers."""
    pts = profiles.select("customerId", read_integer("income").alias("income"), read_integer("spendingScore").alias("spendingScore"))
    return pts.where(F.col("income").between(1, 1000) & F.col("spendingScore").between(1, 1000))


def kmeans_customer_segments(spark: SparkSession, folder: str, k: int = SEGMENTS) -> DataFrame:
    """Each profile point with its segment (0..k-1) and the segment's centre."""
    assigned, centres = kmeans(segment_points(tables.profiles(spark, folder)), k, "income", "spendingScore")
    return with_centres(assigned, centres).select("customerId", "income", "spendingScore", "segment", "centre_income", "centre_score")


def segment_category_mix(spark: SparkSession, folder: str, k: int = SEGMENTS) -> DataFrame:
    """Recommendations per customer segment and product category, with the share in the segment.

    Segments are fitted on the profile table; each recommendation is placed in
    the segment nearest to its profile's (income, score), computed as an
    expression over the k centres, so no join is needed. Recommendations
    whose profile has no usable income and score fall in segment null.
    """
    _, centres = kmeans(segment_points(tables.profiles(spark, folder)), k, "income", "spendingScore")
    recs = recommend(tables.messages(spark, folder), tables.profiles(spark, folder))
    recs = recs.withColumn("inc", read_integer("income")).withColumn("sc", read_integer("spendingScore"))
    usable = F.col("inc").between(1, 1000) & F.col("sc").between(1, 1000)
    recs = recs.withColumn("segment", F.when(usable, nearest_centre(centres, "inc", "sc")).cast("int"))
    mix = recs.groupBy("segment", "productCategory").agg(
        F.count(F.lit(1)).alias("recommendations"), F.countDistinct("customerId").alias("customers")
    )
    share = F.col("recommendations") / F.sum("recommendations").over(Window.partitionBy("segment"))
    return with_centres(mix.withColumn("share", share), centres).select(
        "segment", "centre_income", "centre_score", "productCategory", "recommendations", "customers", "share"
    )
