"""Overlapping visits, people seen together, entries, and rewritten archives (all rows are made up)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from mallflow.operators.companions import linked_people
from mallflow.operators.components import connected_components
from mallflow.operators.occupancy import daily_peaks
from mallflow.operators.positions import project_envelope
from mallflow.plans.corrections import without_people
from mallflow.plans.recommendations import recommend
from mallflow.schemas import KEYED_MESSAGE_SCHEMA, MESSAGE_SCHEMA, PROFILE_SCHEMA
from mallflow.sources.archive import former_versions, publish_version, read_version
from mallflow.sources.messages import FolderTopic
from mallflow.streaming import jobs
from tests.conftest import rows_of
from tests.plan_text import plan_text

MIDNIGHT = dt.datetime(2026, 3, 2)
SECOND = dt.timedelta(seconds=1)


def test_peaks_match_a_count_at_every_instant(spark):
    rng = random.Random(4)
    visits = []
    for _ in range(250):
        start = MIDNIGHT + rng.randrange(3 * 24 * 60) * 60 * SECOND
        visits.append((start, start + rng.choice([0, 59, 60, 3600, 40 * 3600]) * SECOND))
    table = spark.createDataFrame(visits, "visit_start timestamp, visit_end timestamp")
    want = []
    for day in range(6):
        begin, end = MIDNIGHT + dt.timedelta(days=day), MIDNIGHT + dt.timedelta(days=day + 1)
        instants = {max(a, begin) for a, b in visits if a < end and b >= begin}
        counts = {t: sum(a <= t <= b for a, b in visits) for t in instants}
        if counts:
            peak = max(counts.values())
            want.append((begin.date(), peak, min(t for t, n in counts.items() if n == peak)))
    for minutes in (1, 600):
        assert sorted(tuple(r) for r in daily_peaks(table, minutes * 60_000_000).collect()) == want
    assert daily_peaks(table.limit(0)).count() == 0


def test_groups_are_those_of_all_pairs(spark):
    """People with few spots, frequent visitors, a spot where everybody was, and two spots in one minute."""
    rng = random.Random(9)
    spots = [(str(p), MIDNIGHT + m * 60 * SECOND, float(rng.randrange(2)), 0.0) for p in range(60) for m in rng.sample(range(300), rng.choice([2, 4, 9, 60]))]
    spots += [(str(p), MIDNIGHT, 7.0, 7.0) for p in range(60)] + [("twice", MIDNIGHT + m * 60 * SECOND, x, 9.0) for m in (900, 901) for x in (1.0, 2.0)]
    spots += [("too", *s[1:]) for s in spots if s[0] == "twice"] + spots[:50]
    by_person = {}
    for person, *spot in spots:
        by_person.setdefault(person, set()).add(tuple(spot))
    groups = {p: {p} for p in by_person}
    for a in by_person:
        for b in by_person:
            if len({minute for minute, *_ in by_person[a] & by_person[b]}) >= 3 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for member in groups[b]:
                    groups[member] = groups[a]
    want = {p: min(g) for p, g in groups.items() if len(g) > 1}
    table = spark.createDataFrame(spots, "customerId string, minute timestamp, x double, y double")
    for few in (3, 12, 100):
        assert dict(map(tuple, connected_components(linked_people(table, 3, few)).collect())) == want
    assert 2 < len(want) < 60 and "twice" not in want


def messages(spark, rows):
    full = [(key.encode(), value if value is None else value.encode(), "person_info", 0, offset, sent, 0) for key, value, offset, sent in rows]
    return spark.createDataFrame(full, MESSAGE_SCHEMA)


def test_entries_over_restarts_copies_and_batches(spark, scratch):
    """Outside, inside, inside, outside, inside: two entries, however the messages are cut into batches."""
    places = ["0,0", "100,100", "100,101", "abc,100", "0,0", "100,102", "100,103"]
    rows = [(f"k{i}", f"1,{place}", i, MIDNIGHT + i * SECOND) for i, place in enumerate(places)]
    rows += [("other", "2,100,100", 50, MIDNIGHT), ("nobody", "3,100,100", 51, MIDNIGHT), ("null", None, 52, MIDNIGHT)]
    profiles = spark.createDataFrame([("1", "Male", "20", "10", "10"), ("1", "Female", "20", "10", "10"), ("2", "Male", "x", "10", "10")], PROFILE_SCHEMA)
    for cuts in ([10], [2, 10], [1, 2, 3, 4, 5, 6, 7, 10]):
        folder = f"{scratch}/{len(cuts)}"
        source, sink = FolderTopic(f"{folder}/in/*"), FolderTopic(f"{folder}/out", schema=KEYED_MESSAGE_SCHEMA)
        for n, (start, stop) in enumerate(zip([0, *cuts], cuts)):
            # Each batch brings a copy of the record before it.
            messages(spark, rows[max(start - 1, 0) : stop]).write.parquet(f"{folder}/in/{n}")
            jobs.run_to_end(jobs.start_entry_recommendations(spark, source, profiles, sink, f"{folder}/checkpoint"))
        found = sink.read(spark).select("key", F.get_json_object("value", "$.clientTimestamp").alias("at"))
        assert sorted(map(tuple, found.collect())) == [("1", "k1"), ("1", "k1"), ("1", "k5"), ("1", "k5"), ("2", "other")]


def test_entries_are_found_for_many_people_at_once(spark, scratch):
    people = 3 * jobs.ENTRY_GROUPS
    source, sink = FolderTopic(f"{scratch}/in/*"), FolderTopic(f"{scratch}/out", schema=KEYED_MESSAGE_SCHEMA)
    profiles = spark.createDataFrame([(str(i), "Male", "20", "10", "10") for i in range(people)], PROFILE_SCHEMA)
    for n, places in enumerate([["0,0", "100,100"], ["100,100", "100,101"]]):
        rows = [(f"k{n}", f"{i},{places[i % 2]}", n * people + i, MIDNIGHT + n * SECOND) for i in range(people)]
        messages(spark, rows).write.parquet(f"{scratch}/in/{n}")
        query = jobs.run_to_end(jobs.start_entry_recommendations(spark, source, profiles, sink, f"{scratch}/checkpoint"))
        assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= jobs.ENTRY_GROUPS
    # Even ids walk in with the second message, odd ones were inside before.
    found = sink.read(spark).select("key", F.get_json_object("value", "$.clientTimestamp"))
    assert sorted(map(tuple, found.collect())) == sorted((str(i), "k0" if i % 2 else "k1") for i in range(people))


def test_an_archive_is_old_or_new(spark, scratch):
    numbers = spark.range(5)
    first = publish_version(numbers, scratch)
    numbers.limit(1).write.parquet(f"{scratch}/versions/99999999999999999999-broken")  # its writer stopped
    assert read_version(spark, scratch).count() == 5 and former_versions(spark, scratch) == []
    publish_version(read_version(spark, scratch).where("id > 2"), scratch)
    assert read_version(spark, scratch).count() == 2 and former_versions(spark, scratch) == [first]


def test_erased_people_leave_no_message(spark):
    values = ["7,1,2", "7", "7,x,y,z", "07,1,2", " 7,1,2", "8,1,2", "8,1,2", "", None]
    log = messages(spark, [("k", value, i, MIDNIGHT) for i, value in enumerate(values)])
    ids = spark.createDataFrame([("7", "delete"), ("nobody", "delete")], "customerId string, op string")
    kept = without_people(log, ids)
    assert sorted(r.offset for r in kept.collect()) == [3, 4, 5, 6, 7, 8] and kept.columns == log.columns
    assert rows_of(without_people(kept, ids)) == rows_of(kept)


def test_envelope_is_key_and_value(spark):
    log = messages(spark, [("k", "7,1,2", 0, MIDNIGHT), ("k", None, 1, MIDNIGHT)])
    assert project_envelope(log).columns == ["key", "value"]
    assert [tuple(r) for r in project_envelope(log).orderBy("value").collect()] == [(b"k", None), (b"k", b"7,1,2")]


def test_the_category_rule_runs_before_the_join(spark):
    log = messages(spark, [("k", "7,1,2", 0, MIDNIGHT)])
    profiles = spark.createDataFrame([("7", "Male", "20", "10", "10")], PROFILE_SCHEMA)
    plan = plan_text(recommend(log, profiles), "extended").split("Optimized Logical Plan")[1].split("Physical Plan")[0]
    assert plan.index("Join") < plan.index("Men's Festive wear")
