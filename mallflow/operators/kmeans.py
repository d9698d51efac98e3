"""k-means over two numeric columns, with Lloyd iterations run as Spark aggregations.

Points are first collapsed to distinct (x, y) values with a weight, so each
iteration scans the distinct points only (bounded by the value grid, not by the
number of rows). Only the k centres travel to the driver and back as literals.
Iterations stop when no centre moves, which makes every centre the mean of its
points and every point assigned to a nearest centre.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _squared(x: str, y: str, centre: tuple[float, float]) -> Column:
    dx = F.col(x) - F.lit(centre[0])
    dy = F.col(y) - F.lit(centre[1])
    return dx * dx + dy * dy


def nearest_centre(centres: list[tuple[float, float]], x: str, y: str) -> Column:
    """Index (0-based) of the first centre at the smallest squared distance.

    The centres enter as two array literals, so the generated code is the same
    for every iteration and is compiled once.
    """
    cx = F.array(*[F.lit(float(a)) for a, _ in centres])
    cy = F.array(*[F.lit(float(b)) for _, b in centres])
    px = F.col(x).cast("double")
    py = F.col(y).cast("double")
    d = F.zip_with(cx, cy, lambda a, b: (px - a) * (px - a) + (py - b) * (py - b))
    return F.array_position(d, F.array_min(d)) - 1


def _seed_centres(distinct: DataFrame, k: int, x: str, y: str) -> list[tuple[float, float]]:
    """Farthest-point seeding over distinct points: deterministic and spread out."""
    first = distinct.orderBy(x, y).first()
    if first is None:
        return []
    centres = [(float(first[x]), float(first[y]))]
    while len(centres) < k:
        d = [_squared(x, y, c) for c in centres]
        far = distinct.withColumn("_d", F.least(*d) if len(d) > 1 else d[0]).orderBy(F.col("_d").desc(), x, y).first()
        if far is None or far["_d"] == 0:
            break
        centres.append((float(far[x]), float(far[y])))
    return centres


def fit_centres(points: DataFrame, k: int, x: str, y: str) -> list[tuple[float, float]]:
    """Centres of k-means over the (x, y) points (repeats weigh as separate points)."""
    distinct = points.groupBy(x, y).agg(F.count(F.lit(1)).alias("_w")).persist()
    centres = _seed_centres(distinct, k, x, y)
    while centres:
        rows = (
            distinct.withColumn("_s", nearest_centre(centres, x, y))
            .groupBy("_s")
            .agg((F.sum(F.col(x) * F.col("_w")) / F.sum("_w")).alias("cx"), (F.sum(F.col(y) * F.col("_w")) / F.sum("_w")).alias("cy"))
            .collect()
        )
        means = {r["_s"]: (float(r["cx"]), float(r["cy"])) for r in rows}
        new = [means.get(i) for i in range(len(centres))]
        for i in [i for i, centre in enumerate(new) if centre is None]:
            # A segment that lost all its points starts again at the point farthest from the other centres.
            others = [_squared(x, y, c) for c in new if c is not None]
            far = distinct.orderBy((F.least(*others) if len(others) > 1 else others[0]).desc(), x, y).first()
            new[i] = (float(far[x]), float(far[y]))
        moved = max(abs(a - c) + abs(b - d) for (a, b), (c, d) in zip(new, centres))
        centres = new
        if moved < 1e-9:
            break
    distinct.unpersist()
    return centres


def kmeans(points: DataFrame, k: int, x: str, y: str) -> tuple[DataFrame, list[tuple[float, float]]]:
    """Assign each point a segment 0..k-1; returns (points with segment, centres)."""
    centres = fit_centres(points, k, x, y)
    return points.withColumn("segment", nearest_centre(centres, x, y).cast("int")), centres


def with_centres(assigned: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    """Adds centre_income and centre_score of each point's segment."""
    cx = F.array(*[F.lit(a) for a, _ in centres])
    cy = F.array(*[F.lit(b) for _, b in centres])
    return assigned.withColumn("centre_income", F.get(cx, F.col("segment"))).withColumn("centre_score", F.get(cy, F.col("segment")))
