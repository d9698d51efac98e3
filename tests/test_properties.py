"""Generated dirty text checked against plain-Python versions of the readers and the rule."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from mallflow.functions.numbers import read_decimal, read_integer
from mallflow.functions.rules import CATEGORIES, estimated_spend, product_category
from mallflow.functions.time import parse_client_time

WS = "[ \t\n\x0b\f\r]"  # the regex engine's \s
INT_RE = re.compile(rf"^{WS}*([+-]?[0-9]+){WS}*$")
DEC_RE = re.compile(rf"^{WS}*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?){WS}*$")
TS_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?(Z|[+-][0-9]{2}:[0-9]{2})$")


def py_int(text):
    if text is None:
        return None
    m = INT_RE.match(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def py_spend(income, score):
    a, b = py_int(income), py_int(score)
    if a is None or b is None:
        return None
    p = a * b
    q = abs(p) // 100
    spend = q if p >= 0 else -q
    return spend if -(2**63) <= spend < 2**63 else None


def py_category(gender, age, income, score):
    a, b = py_int(income), py_int(score)
    if a is None or b is None:
        return None
    men = gender == "Male"
    if a * b >= 5100:
        return CATEGORIES[0] if men else CATEGORIES[3]
    years = py_int(age)
    if years is None:
        return None
    if years < 30:
        return CATEGORIES[1] if men else CATEGORIES[4]
    return CATEGORIES[2] if men else CATEGORIES[5]


number_text = st.one_of(
    st.none(),
    st.integers(-300, 300).map(str),
    st.integers(0, 2**63 + 10).map(str),
    st.builds(lambda pad, n, pad2: f"{pad}{n}{pad2}", st.sampled_from(["", " ", "  ", "\t"]), st.integers(-200, 200), st.sampled_from(["", " ", "\n"])),
    st.sampled_from(["", "x", "n/a", "unknown", "1.5", "+7", "-0", "007", "1e2", "٣٠", "5 0", "--1"]),
    st.text(alphabet="0123456789 +-.eEx", max_size=6),
)
gender_text = st.one_of(st.none(), st.sampled_from(["Male", "Female", "male", "Male ", " Female", "M", "F", "Ｍale", "", "Not stated"]))

PROFILE = "gender string, age string, income string, spendingScore string"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(gender_text, number_text, number_text, number_text), min_size=1, max_size=40))
def test_rule_and_spend_match_python(spark_once, rows):
    df = spark_once.createDataFrame(rows, PROFILE)
    got = df.select(product_category().alias("c"), estimated_spend().alias("s")).collect()
    assert [r.c for r in got] == [py_category(*row) for row in rows]
    assert [r.s for r in got] == [py_spend(row[2], row[3]) for row in rows]


@settings(max_examples=15, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=40))
def test_readers_match_python(spark_once, texts):
    df = spark_once.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(read_integer("t").alias("i"), read_decimal("t").alias("d")).collect()
    assert [r.i for r in got] == [py_int(t) for t in texts]
    for r, t in zip(got, texts):
        m = DEC_RE.match(t) if t is not None else None
        assert (r.d is None) == (m is None), t
        if m:
            assert r.d == float(m.group(1))


time_text = st.one_of(
    st.builds(
        lambda d, frac, off: d.strftime("%Y-%m-%dT%H:%M:%S") + frac + off,
        st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31)),
        st.sampled_from(["", ".1", ".12", ".123", ".1234"]),
        st.sampled_from(["Z", "+00:00", "+05:30", "-05:00", "", "+0530", " Z"]),
    ),
    st.sampled_from(["", "not-a-time", "1772540612012", "2026-03-02 10:03:59.255", "2026-02-30T00:00:00Z"]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(time_text, min_size=1, max_size=30))
def test_client_time_matches_python(spark_once, texts):
    df = spark_once.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_client_time("t").alias("ts")).collect()]
    for value, text in zip(got, texts):
        if not TS_RE.match(text):
            assert value is None, text
            continue
        try:
            want = dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
        except ValueError:
            want = None
        got_utc = None if value is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value
        assert got_utc == want, text
