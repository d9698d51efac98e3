"""Change-feed replay on small hand-built feeds: order, repeats, late changes, deletes."""

import datetime as dt

from mallflow.operators.changes import apply_changes, changes_before, latest_changes, profile_versions
from mallflow.schemas import CHANGE_SCHEMA, PROFILE_SCHEMA


def t(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


# Profiles and changes below are made up for the test.
PROFILES = [
    ("1", "Male", "30", "50", "50"),
    ("1", "Male", "30", "50", "50"),  # repeated row
    ("2", "Female", "25", "60", "90"),
    ("3", "Female", "40", "20", "20"),
    (None, "Male", "30", "30", "30"),
]
CHANGES = [
    (10, "1", "update", "Male", "31", "51", "51", t(5)),
    (11, "2", "delete", None, None, None, None, t(6)),
    (12, "4", "update", "Female", "22", "40", "40", t(7)),  # update of an absent id inserts it
    (13, "5", "delete", None, None, None, None, t(7)),  # delete of an absent id does nothing
    (14, "1", "update", "Male", "99", "99", "99", t(4)),  # arrives late: older than change 10
    (14, "1", "update", "Male", "99", "99", "99", t(4)),  # repeated row
    (15, "3", "update", "Female", "41", "21", "21", t(8)),
    (16, "3", "insert", "Female", "42", "22", "22", t(8)),  # same instant: larger change_id wins
]


def frames(spark):
    return spark.createDataFrame(PROFILES, PROFILE_SCHEMA), spark.createDataFrame(CHANGES, CHANGE_SCHEMA)


def test_upsert_final_state(spark):
    p, c = frames(spark)
    got = sorted(apply_changes(p, c).collect(), key=lambda r: (r.customerId is None, r.customerId or ""))
    assert [tuple(r) for r in got] == [
        ("1", "Male", "31", "51", "51"),
        ("3", "Female", "42", "22", "22"),
        ("4", "Female", "22", "40", "40"),
        (None, "Male", "30", "30", "30"),
    ]


def test_file_order_does_not_matter(spark):
    p, _ = frames(spark)
    shuffled = spark.createDataFrame(list(reversed(CHANGES)), CHANGE_SCHEMA)
    a = sorted(tuple(r) for r in apply_changes(p, shuffled).fillna("~").collect())
    b = sorted(tuple(r) for r in apply_changes(*frames(spark)).fillna("~").collect())
    assert a == b


def test_as_of_includes_late_changes_before_instant(spark):
    p, c = frames(spark)
    got = {r.customerId: tuple(r) for r in apply_changes(p, changes_before(c, "2026-03-05T00:00:00Z")).collect()}
    # Only the late change 14 (changed_at 4 March) applies; id 1's two rows become one.
    assert got["1"] == ("1", "Male", "99", "99", "99")
    assert "4" not in got and "2" in got


def test_latest_change_keeps_deletes(spark):
    _, c = frames(spark)
    got = {r.customerId: (r.change_id, r.op) for r in latest_changes(c).collect()}
    assert got == {"1": (10, "update"), "2": (11, "delete"), "3": (16, "insert"), "4": (12, "update"), "5": (13, "delete")}


def norm(v):
    return None if v is None else v.replace(tzinfo=None)


def test_history_spans(spark):
    p, c = frames(spark)
    rows = profile_versions(p, c).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.customerId, []).append((r.age, r.valid_from, r.valid_to))
    ones = sorted((a, norm(f), norm(to)) for a, f, to in by_id["1"])
    assert ones == sorted(
        [
            ("30", None, dt.datetime(2026, 3, 4)),
            ("30", None, dt.datetime(2026, 3, 4)),
            ("99", dt.datetime(2026, 3, 4), dt.datetime(2026, 3, 5)),
            ("31", dt.datetime(2026, 3, 5), None),
        ],
        key=str,
    )
    threes = sorted(((a, norm(f), norm(to)) for a, f, to in by_id["3"]), key=str)
    # Change 15 is ended by change 16 at its own instant: valid_from = valid_to.
    assert ("41", dt.datetime(2026, 3, 8), dt.datetime(2026, 3, 8)) in threes
    assert ("42", dt.datetime(2026, 3, 8), None) in threes
    assert "5" not in by_id
