"""Approximate queries within their stated bounds; k-means at a fixed point; odd tables."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mallflow.operators.positions import with_distance
from mallflow.plans import recommendations, reports, segments
from mallflow.plans.reports import ENVELOPE
from mallflow.operators.positions import fence_events
from mallflow.sources import tables


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r.day: r.visitors for r in reports.distinct_visitors_daily(spark, sf001).collect()}
    approx = {r.day: r.visitors for r in reports.approx_distinct_visitors_daily(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distance_quantiles_rank_bound(spark, sf001):
    dist = sorted(r.distance for r in with_distance(fence_events(tables.messages(spark, sf001))).select("distance").collect())
    n = len(dist)
    for r in reports.approx_distance_quantiles(spark, sf001).collect():
        ranks = [i + 1 for i, v in enumerate(dist) if v == r.distance]
        assert ranks, "returned distance must be an event distance"
        assert min(abs(k - r.p * n) for k in ranks) <= 0.01 * n


def test_top_visitors_heavy_hitter_bounds(spark, sf001):
    fence = fence_events(tables.messages(spark, sf001), keep=ENVELOPE).where(F.col("customerId").isNotNull())
    exact = Counter(r.customerId for r in fence.select("customerId").collect())
    n = sum(exact.values())
    got = {r.customerId: r.events for r in reports.approx_top_visitors(spark, sf001).collect()}
    assert all(abs(got[c] - exact[c]) <= 0.001 * n for c in got)
    assert {c for c, k in exact.items() if k > 0.01 * n} <= set(got)
    assert not {c for c in got if exact[c] < 0.005 * n}


def test_top_visitors_order(spark, sf001):
    rows = reports.top_visitors(spark, sf001).orderBy("rank").collect()
    keys = [(-r.events, r.customerId.encode()) for r in rows]
    assert keys == sorted(keys) and [r.rank for r in rows] == list(range(1, len(rows) + 1))


def test_sample_per_category_bound(spark, sf001):
    full = Counter(r.productCategory for r in recommendations.classify_product_category(spark, sf001).select("productCategory").collect())
    sample = Counter(r.productCategory for r in reports.sample_recommendations_by_category(spark, sf001).select("productCategory").collect())
    for cat, n in full.items():
        assert abs(sample[cat] - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1


def test_radius_sweep_never_decreases(spark, sf001):
    rows = sorted(reports.geofence_radius_sweep(spark, sf001).collect(), key=lambda r: r.radius)
    assert [r.radius for r in rows] == [25, 50, 75, 100, 125]
    assert all(a.inside <= b.inside and a.persons <= b.persons for a, b in zip(rows, rows[1:]))


def test_kmeans_fixed_point(spark, sf001):
    pts = segments.kmeans_customer_segments(spark, sf001).collect()
    by_seg = {}
    for p in pts:
        by_seg.setdefault(p.segment, []).append(p)
    assert sorted(by_seg) == [0, 1, 2, 3, 4]
    centres = {}
    for s, members in by_seg.items():
        cx = sum(m.income for m in members) / len(members)
        cy = sum(m.spendingScore for m in members) / len(members)
        assert abs(cx - members[0].centre_income) < 1e-6 and abs(cy - members[0].centre_score) < 1e-6
        centres[s] = (cx, cy)
    for p in pts:
        own = (p.income - centres[p.segment][0]) ** 2 + (p.spendingScore - centres[p.segment][1]) ** 2
        best = min((p.income - a) ** 2 + (p.spendingScore - b) ** 2 for a, b in centres.values())
        assert own <= best * (1 + 1e-6) + 1e-9


BATCH_QUERIES = [
    recommendations.batch_recommendations,
    recommendations.clean_recommendations,
    recommendations.sql_product_category,
    recommendations.encode_json_messages,
    reports.footfall_hourly,
    reports.heatmap_grid,
    reports.late_message_report,
    reports.first_recommendation_per_day,
    reports.customer_last_seen,
    reports.offset_gap_report,
    reports.partition_throughput_minutely,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_odd_tables_run(spark, odd, query):
    """The small copy with nulls, repeated rows and repeated keys runs without errors."""
    assert query(spark, odd).count() >= 0
