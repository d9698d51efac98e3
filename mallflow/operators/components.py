"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallflow.sources.tables import StepTables


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links(a, b)`` the smallest node that it can reach: ``(node, component)``.

    Links have no direction; nulls and self-links are ignored. Each step hangs every node's larger
    neighbours, then its smaller ones, below its smallest neighbour, until the links form stars. Steps
    are minimum aggregations and equi-joins, so a node with very many links is spread over tasks. Each step's links are written
    to the shared work folder, which keeps plans short and survives lost executors; those of the step before are deleted.
    """
    tables = StepTables(links.sparkSession, "components")
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v AND a IS NOT NULL AND b IS NOT NULL")
    edges = tables.store("links", edges.distinct())
    before, last = None, "links"
    step = 0
    while True:
        # Larger neighbours of each node go below the node's smallest neighbour (or itself).
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Smaller neighbours, and the node itself, go below the smallest of them.
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = tables.store(f"step={step}", moved.union(least.select("u", F.col("m").alias("v"))).distinct())
        tables.drop(last)
        last = f"step={step}"
        now = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == before:
            break
        before, step = now, step + 1
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
