"""Streaming jobs: the same rows as batch however the input is split, across restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from mallflow.operators.changes import apply_changes
from mallflow.plans.quality import dedupe_log
from mallflow.plans.recommendations import recommend, to_messages
from mallflow.schemas import CHANGE_SCHEMA, KEYED_MESSAGE_SCHEMA, MESSAGE_SCHEMA, PROFILE_SCHEMA
from mallflow.sources import tables
from mallflow.sources.messages import FolderTopic
from mallflow.streaming import jobs
from mallflow.streaming.tables import BatchLog, new_run
from tests.conftest import rows_of


def land(df, landing, name, files=1):
    df.repartition(files).write.parquet(os.path.join(landing, name))


def time_slices(df, n, col="timestamp"):
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    step = (hi - lo) / n
    cuts = [lo + step * i for i in range(1, n)]
    out, prev = [], None
    for c in cuts + [None]:
        cond = F.lit(True)
        if prev is not None:
            cond = cond & (F.col(col) >= F.lit(prev))
        if c is not None:
            cond = cond & (F.col(col) < F.lit(c))
        out.append(df.where(cond))
        prev = c
    return out


def msg(spark, rows):
    """Made-up messages for the tests; rows: (key text, value text, partition, offset, sent datetime)."""
    data = [(k.encode() if k is not None else None, v.encode() if v is not None else None, "person_info", p, o, ts, 0) for k, v, p, o, ts in rows]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def test_stream_equals_batch_and_resumes(spark, sf0001, scratch):
    messages = tables.messages(spark, sf0001)
    profiles = tables.profiles(spark, sf0001)
    landing, sink = f"{scratch}/landing", FolderTopic(f"{scratch}/sink", schema=KEYED_MESSAGE_SCHEMA)
    source = FolderTopic(f"{landing}/*", max_files_per_trigger=1)
    parts = time_slices(messages, 4)
    for i, part in enumerate(parts[:2]):
        land(part, landing, f"s{i}")
    jobs.run_to_end(jobs.start_recommendations(spark, source, profiles, sink, f"{scratch}/ck"))
    first = sink.read(spark).count()
    for i, part in enumerate(parts[2:], start=2):
        land(part, landing, f"s{i}")
    jobs.run_to_end(jobs.start_recommendations(spark, source, profiles, sink, f"{scratch}/ck"))
    after = sink.read(spark).count()
    jobs.run_to_end(jobs.start_recommendations(spark, source, profiles, sink, f"{scratch}/ck"))
    assert sink.read(spark).count() == after > first > 0
    assert rows_of(sink.read(spark)) == rows_of(to_messages(recommend(messages, profiles)))


def test_first_per_key_streams(spark, scratch):
    t0 = dt.datetime(2026, 3, 2, 10)
    s = dt.timedelta(seconds=1)
    batch1 = [
        ("k1", "1,100,100", 0, 0, t0),
        ("k1", "1,100,100", 1, 0, t0 + s),  # producer retry, later offset
        ("k2", "2,100,100", 0, 1, t0 + 2 * s),
        ("k2", "2,100,100", 0, 1, t0 + 2 * s),  # archive copy
    ]
    batch2 = [
        ("k1", "1,100,100", 1, 5, t0 + 3 * s),  # repeat in a later batch: never emitted
        ("k3", "1,101,100", 0, 2, t0 + 4 * s),
        ("k4", "3,100,100", 0, 3, t0 + dt.timedelta(days=1)),
        ("k2", "2,100,100", 2, 9, t0 + dt.timedelta(days=10)),  # a copy ten days later
    ]
    landing = f"{scratch}/landing"
    land(msg(spark, batch1), landing, "a")
    source = FolderTopic(f"{landing}/*", max_files_per_trigger=1)
    dedupe_out, visits_out = BatchLog(f"{scratch}/dedupe"), BatchLog(f"{scratch}/visits")
    for run in range(3):
        jobs.run_to_end(jobs.start_dedupe(spark, source, dedupe_out, f"{scratch}/ck_d"))
        jobs.run_to_end(jobs.start_first_visit(spark, source, visits_out, f"{scratch}/ck_v"))
        if run == 0:
            land(msg(spark, batch2), landing, "b")
    everything = msg(spark, batch1 + batch2)
    assert rows_of(dedupe_out.read(spark, MESSAGE_SCHEMA).select(*MESSAGE_SCHEMA.fieldNames())) == rows_of(dedupe_log(everything))
    firsts = {r.customerId: (r.first_partition, r.first_offset) for r in visits_out.read(spark, jobs.FIRST_VISIT_SCHEMA).collect()}
    assert firsts == {"1": (0, 0), "2": (0, 1), "3": (0, 3)}


def test_daily_suppression(spark, scratch):
    t0 = dt.datetime(2026, 3, 2, 23, 0)
    rows1 = [("a", "1,100,100", 0, 0, t0), ("b", "1,90,100", 0, 1, t0 + dt.timedelta(minutes=30))]
    rows2 = [("c", "1,80,100", 0, 2, t0 + dt.timedelta(minutes=50)), ("d", "1,70,100", 0, 3, t0 + dt.timedelta(hours=2))]
    profiles = spark.createDataFrame([("1", "Male", "20", "10", "10"), ("1", "Female", "20", "10", "10")], PROFILE_SCHEMA)
    landing, out = f"{scratch}/landing", BatchLog(f"{scratch}/out")
    source = FolderTopic(f"{landing}/*", max_files_per_trigger=1)
    land(msg(spark, rows1), landing, "a")
    jobs.run_to_end(jobs.start_daily_suppression(spark, source, profiles, out, f"{scratch}/ck"))
    land(msg(spark, rows2), landing, "b")
    jobs.run_to_end(jobs.start_daily_suppression(spark, source, profiles, out, f"{scratch}/ck"))
    got = sorted((str(r.day), r.clientTimestamp, r.gender) for r in jobs.read_daily(spark, out).collect())
    # One per day; of the two profiles of the first message, the smaller gender text.
    assert got == [("2026-03-02", "a", "Female"), ("2026-03-03", "d", "Female")]


def test_upsert_stream_is_order_independent(spark, sf0001, scratch):
    profiles, changes = tables.profiles(spark, sf0001), tables.changes(spark, sf0001)
    landing = f"{scratch}/landing"
    parts = time_slices(changes, 3, col="changed_at")
    log = BatchLog(f"{scratch}/table")
    topic = FolderTopic(f"{landing}/*", schema=CHANGE_SCHEMA, max_files_per_trigger=1)
    for i, part in enumerate(reversed(parts + [changes.limit(5)])):  # newest first, plus repeated rows
        land(part, landing, f"c{i}")
        jobs.run_to_end(jobs.start_upsert_profiles(spark, topic, log, f"{scratch}/ck"))
    assert rows_of(jobs.read_profiles(spark, profiles, log)) == rows_of(apply_changes(profiles, changes))


def test_refresh_uses_profiles_of_the_send_day(spark, scratch):
    day1 = dt.datetime(2026, 3, 2, 12)
    day2 = dt.datetime(2026, 3, 3, 12)
    profiles = spark.createDataFrame([("1", "Male", "20", "10", "10")], PROFILE_SCHEMA)
    changes = spark.createDataFrame(
        [(1, "1", "update", "Male", "40", "10", "10", dt.datetime(2026, 3, 2, 18)), (2, "2", "insert", "Female", "20", "90", "90", dt.datetime(2026, 3, 2, 19))],
        CHANGE_SCHEMA,
    )
    history = jobs.ProfileHistory(lambda: (profiles, changes))
    landing, out = f"{scratch}/landing", BatchLog(f"{scratch}/out")
    source = FolderTopic(f"{landing}/*", max_files_per_trigger=1)
    land(msg(spark, [("t1", "1,100,100", 0, 0, day1), ("t2", "2,100,100", 0, 1, day1)]), landing, "a")
    land(msg(spark, [("t3", "1,100,100", 0, 2, day2), ("t4", "2,100,100", 0, 3, day2)]), landing, "b")
    jobs.run_to_end(jobs.start_refresh_recommendations(spark, source, history, out, f"{scratch}/ck"))
    got = sorted((r.key, r.value) for r in out.read(spark, KEYED_MESSAGE_SCHEMA).collect())
    assert [k for k, _ in got] == ["1", "1", "2"]
    assert any('"age":"20"' in v and '"clientTimestamp":"t1"' in v for _, v in got)
    assert any('"age":"40"' in v and '"clientTimestamp":"t3"' in v for _, v in got)


def test_change_audit_flags_late_changes(spark, scratch):
    rows = [
        (1, "1", "update", None, None, None, None, dt.datetime(2026, 3, 5)),
        (2, "1", "update", None, None, None, None, dt.datetime(2026, 3, 4)),  # late
        (4, "2", "update", None, None, None, None, dt.datetime(2026, 3, 4)),
    ]
    later = [
        (2, "1", "update", None, None, None, None, dt.datetime(2026, 3, 4)),  # repeated change_id
        (5, "1", "delete", None, None, None, None, dt.datetime(2026, 3, 4, 12)),  # late against change 1 in state
        (3, "2", "insert", None, None, None, None, dt.datetime(2026, 3, 3)),  # arrives after change 4
        (6, "2", "update", None, None, None, None, dt.datetime(2026, 3, 6)),
    ]
    landing, sink = f"{scratch}/landing", FolderTopic(f"{scratch}/sink", schema=jobs.AUDIT_SCHEMA)
    topic = FolderTopic(f"{landing}/*", schema=CHANGE_SCHEMA, max_files_per_trigger=1)
    land(spark.createDataFrame(rows, CHANGE_SCHEMA), landing, "a")
    jobs.run_to_end(jobs.start_change_audit(spark, topic, sink, f"{scratch}/ck"))
    land(spark.createDataFrame(later, CHANGE_SCHEMA), landing, "b")
    jobs.run_to_end(jobs.start_change_audit(spark, topic, sink, f"{scratch}/ck"))
    got = sorted((r.change_id, r.late) for r in sink.read(spark).collect())
    assert got == [(1, False), (2, True), (3, True), (4, False), (5, True), (6, False)]


def test_category_counts_stream(spark, sf0001, scratch):
    messages, profiles = tables.messages(spark, sf0001), tables.profiles(spark, sf0001)
    landing = f"{scratch}/landing"
    for i, part in enumerate(time_slices(messages, 3)):
        land(part, landing, f"s{i}")
    log = BatchLog(f"{scratch}/table")
    jobs.run_to_end(jobs.start_category_counts(spark, FolderTopic(f"{landing}/*", max_files_per_trigger=1), profiles, log, f"{scratch}/ck"))
    want = recommend(messages, profiles).groupBy("productCategory").count()
    assert rows_of(log.read_last_batch(spark, jobs.CATEGORY_COUNT_SCHEMA)) == rows_of(want)


def test_replayed_batch_counts_once(spark, scratch):
    """A batch written again by a later run (a replay after a restart) is read once."""
    log = BatchLog(f"{scratch}/log")
    rows = spark.createDataFrame([("a",), ("b",)], "k string")
    log.write(rows, 0, new_run())
    log.write(rows, 0, new_run())
    log.write(rows.limit(1), 1, new_run())
    assert sorted(r.k for r in log.read(spark, rows.schema).collect()) == ["a", "a", "b"]
    assert sorted(r.k for r in log.read_last_batch(spark, rows.schema).collect()) == ["a"]


def test_stream_sessions_join_events_thirty_minutes_apart(spark, scratch):
    t0 = dt.datetime(2026, 3, 2, 10)
    keys = [t0, t0 + dt.timedelta(minutes=30), t0 + dt.timedelta(minutes=60, milliseconds=1)]
    rows = [(k.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z", "1,100,100", 0, i, k) for i, k in enumerate(keys)]
    later = [("2026-03-03T10:00:00.000Z", "2,100,100", 0, 9, t0 + dt.timedelta(days=1))]  # moves the watermark on
    landing, sink = f"{scratch}/landing", FolderTopic(f"{scratch}/sink", schema="customerId string, visit_start timestamp, visit_end timestamp, events bigint")
    source = FolderTopic(f"{landing}/*", max_files_per_trigger=1)
    land(msg(spark, rows), landing, "a")
    land(msg(spark, later), landing, "b")
    jobs.run_to_end(jobs.start_sessions(spark, source, sink, f"{scratch}/ck"))
    got = sorted(r.events for r in sink.read(spark).where("customerId = '1'").collect())
    assert got == [1, 2]


def test_stream_with_large_profiles_is_salted(spark, sf0001, scratch):
    """Profiles over the broadcast limit: the stream joins them salted, with the same rows."""
    messages, profiles = tables.messages(spark, sf0001), tables.profiles(spark, sf0001)
    landing, sink = f"{scratch}/landing", FolderTopic(f"{scratch}/sink", schema=KEYED_MESSAGE_SCHEMA)
    for i, part in enumerate(time_slices(messages, 2)):
        land(part, landing, f"s{i}")
    query = jobs.start_recommendations(
        spark, FolderTopic(f"{landing}/*", max_files_per_trigger=1), profiles, sink, f"{scratch}/ck", max_broadcast_rows=10
    )
    jobs.run_to_end(query)
    assert rows_of(sink.read(spark)) == rows_of(to_messages(recommend(messages, profiles)))


def test_windowed_footfall_drops_readings_behind_the_watermark(spark, scratch):
    t0 = dt.datetime(2026, 3, 2, 10, 0)

    def key(t):
        return t.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"

    first = [(key(t0 + dt.timedelta(minutes=m)), f"{i},100,100", 0, i, t0 + dt.timedelta(minutes=m)) for i, m in enumerate([0, 1, 6])]
    # The watermark moves between micro-batches: this batch moves it past 10:05 ...
    later = [(key(t0 + dt.timedelta(hours=2)), "7,100,100", 0, 10, t0 + dt.timedelta(hours=2))]
    # ... so in the next batch a reading for 10:02 (sent two hours late) is dropped.
    late = [
        (key(t0 + dt.timedelta(minutes=2)), "8,100,100", 0, 11, t0 + dt.timedelta(hours=2, minutes=1)),
        (key(t0 + dt.timedelta(hours=4)), "9,100,100", 0, 12, t0 + dt.timedelta(hours=4)),
    ]
    schema = "window_start timestamp, window_end timestamp, events bigint, persons bigint"
    landing, sink = f"{scratch}/landing", FolderTopic(f"{scratch}/sink", schema=schema)
    source = FolderTopic(f"{landing}/*", max_files_per_trigger=1)
    # One arrival per run, so the order is certain; the watermark survives restarts.
    for name, rows in [("a", first), ("b", later), ("c", late)]:
        land(msg(spark, rows), landing, name)
        jobs.run_to_end(jobs.start_windowed_footfall(spark, source, sink, f"{scratch}/ck"))
    got = {r.window_start: (r.events, r.persons) for r in sink.read(spark).collect()}
    assert got[t0] == (2, 2)  # the late reading for 10:02 was dropped
    assert got[t0 + dt.timedelta(minutes=5)] == (1, 1)
