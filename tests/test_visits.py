"""Visits, gaps and first/last picks checked against brute force on small built rows."""

import datetime as dt
import random

from mallflow.operators.latest import pick_per_key
from mallflow.operators.sessions import visits
from mallflow.plans.reports import offset_gaps
from mallflow.plans.visits import message_visits, visit_events
from tests.plan_text import plan_text


def brute_visits(events, gap_s=1800):
    out = []
    by = {}
    for p, ts in events:
        by.setdefault(p, []).append(ts)
    for p, times in by.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for ts in times[1:]:
            if (ts - prev).total_seconds() > gap_s:
                out.append((p, start, prev, n))
                start, n = ts, 0
            prev = ts
            n += 1
        out.append((p, start, prev, n))
    return sorted(out)


def test_visits_match_brute_force(spark):
    # Event times are made up for the test.
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 2)
    events = []
    for person in ["42", "7", "07"]:
        t = base
        for _ in range(300 if person == "42" else 40):
            # Gaps around the 30-minute boundary, some exactly 30 minutes.
            t += dt.timedelta(seconds=rng.choice([1, 60, 1799, 1800, 1801, 3600, 7200, 29]))
            events.append((person, t))
    events.append(("7", events[-1][1]))  # a repeated instant
    df = spark.createDataFrame(events, "customerId string, ts timestamp")
    got = sorted(tuple(r) for r in visits(df, "customerId", "ts").collect())
    assert got == brute_visits(events)


def test_exactly_thirty_minutes_continues(spark):
    base = dt.datetime(2026, 3, 2, 10)
    events = [("1", base), ("1", base + dt.timedelta(minutes=30)), ("1", base + dt.timedelta(minutes=60, seconds=1))]
    df = spark.createDataFrame(events, "customerId string, ts timestamp")
    got = sorted(tuple(r)[1:] for r in visits(df, "customerId", "ts").collect())
    assert [n for *_, n in got] == [2, 1]


def test_offset_gaps(spark):
    present = [(0, o) for o in [0, 1, 2, 5, 6, 9, 9, 10]] + [(1, o) for o in [3, 4, 5]] + [(2, o) for o in [7]]
    df = spark.createDataFrame(present, "partition int, offset bigint")
    got = sorted(tuple(r) for r in offset_gaps(df).collect())
    assert got == [(0, 3, 4, 2), (0, 7, 8, 2)]


def test_pick_per_key_ties_and_nulls(spark):
    rows = [("a", 2, 1, "x"), ("a", 1, 5, "y"), ("a", 1, 3, "z"), ("b", None, 1, "n"), ("b", 0, 0, "m")]
    df = spark.createDataFrame(rows, "k string, t int, o int, v string")
    smallest = {r.k: r.v for r in pick_per_key(df, ["k"], ["t", "o"], ["v"]).collect()}
    largest = {r.k: r.v for r in pick_per_key(df, ["k"], ["t", "o"], ["v"], largest=True).collect()}
    assert smallest == {"a": "z", "b": "n"}  # nulls sort first
    assert largest == {"a": "x", "b": "m"}


def test_more_messages_make_more_tasks_not_larger_ones(spark):
    # Messages are made up for the test; each comes twice.
    log = spark.createDataFrame([(f"2026-03-02T10:{i % 60:02d}:00Z".encode(), f"{i},100,100".encode()) for i in [*range(50), *range(50)]], "key binary, value binary")
    events = visit_events(log, per_task=10)
    assert events.rdd.getNumPartitions() == 10
    assert sorted(int(r.customerId) for r in events.collect()) == list(range(50))


def test_more_messages_make_more_sorts_not_larger_ones(spark):
    # Messages are made up for the test: two of each person, an hour apart.
    log = spark.createDataFrame([(f"2026-03-02T1{i % 2}:00:00Z".encode(), f"{i // 2},100,100".encode()) for i in range(100)], "key binary, value binary")
    found = message_visits(log, per_task=50, per_sort=10)
    assert found.rdd.getNumPartitions() == 10
    assert sorted((int(r.customerId), r.visit_start.hour, r.events) for r in found.collect()) == [(p, h, 1) for p in range(50) for h in (10, 11)]


def test_visits_sort_once(spark):
    """Sums and picks over visits need no hash tables or sorts beside the one by person."""
    events = spark.createDataFrame([("1", dt.datetime(2026, 3, 2))], "customerId string, ts timestamp")
    plan = plan_text(visits(events, "customerId", "ts"), "simple")
    assert plan.count("Sort [") == 1 and plan.count("HashAggregate(") == 2
