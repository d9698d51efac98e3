"""Laws between queries, checked on the sf0.01 tables."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mallflow.functions.messages import json_object
from mallflow.functions.time import utc_date
from mallflow.operators.changes import apply_changes, changes_before, profile_versions
from mallflow.operators.profiles import classify
from mallflow.plans import profiles, recommendations, reports, tracker
from mallflow.plans.recommendations import ENVELOPE, recommend
from mallflow.schemas import RECOMMENDATION_COLUMNS
from mallflow.sources import tables
from tests.conftest import rows_of


@pytest.mark.parametrize("instant", ["2026-03-02T00:00:00Z", "2026-03-09T12:00:00Z", "2026-03-16T00:00:00Z", "2026-04-01T00:00:00Z"])
def test_versions_in_force_equal_replay(spark, sf001, instant):
    p, c = tables.profiles(spark, sf001), tables.changes(spark, sf001)
    at = F.lit(instant).cast("timestamp")
    v = profile_versions(p, c)
    in_force = v.where((F.col("valid_from").isNull() | (F.col("valid_from") < at)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= at)))
    assert rows_of(in_force.select(*p.columns)) == rows_of(apply_changes(p, changes_before(c, instant)))


def test_partitioned_export_reads_back(spark, sf001):
    got = recommendations.recommendations_partitioned_export(spark, sf001)
    recs = recommend(tables.messages(spark, sf001), tables.profiles(spark, sf001), keep=ENVELOPE)
    want = recs.select(
        utc_date("timestamp").alias("send_date"),
        "productCategory",
        F.col("customerId").alias("key"),
        json_object(RECOMMENDATION_COLUMNS).alias("value"),
    )
    assert rows_of(got.select("send_date", "productCategory", "key", "value")) == rows_of(want)


def test_publish_reads_back_encoded_readings(spark, sf001):
    assert rows_of(tracker.publish_positions(spark, sf001)) == rows_of(tracker.encode_positions(spark, sf001))


def test_category_changes_brute_force(spark, sf001):
    before_p = tables.profiles(spark, sf001)
    after_p = apply_changes(before_p, tables.changes(spark, sf001))

    def sets(df):
        out = defaultdict(set)
        for r in classify(df).select("customerId", "productCategory").collect():
            out[r.customerId].add(r.productCategory)
        return out

    b, a = sets(before_p), sets(after_p)

    def as_list(s):
        return sorted(x for x in s if x is not None) + ([None] if None in s else [])

    want = {k: (as_list(b.get(k, set())), as_list(a.get(k, set()))) for k in set(b) | set(a) if b.get(k, set()) != a.get(k, set())}
    got = {r.customerId: (list(r.before), list(r.after)) for r in profiles.category_changes_after_updates(spark, sf001).collect()}
    assert got == want


def test_lag_quantiles_rank_bound(spark, sf001):
    ts = reports.client_timestamps(tables.messages(spark, sf001)).where(F.col("client_ts").isNotNull())
    lags = defaultdict(list)
    for r in ts.select(utc_date("sent_ts").alias("day"), ((F.unix_micros("sent_ts") - F.unix_micros("client_ts")) / 1e6).alias("lag")).collect():
        lags[r.day].append(r.lag)
    got = reports.approx_client_lag_quantiles(spark, sf001).collect()
    assert Counter(r.day for r in got) == Counter({d: 3 for d in lags})
    for r in got:
        values = sorted(lags[r.day])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if abs(v - r.lag_seconds) < 1e-9]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1


def test_valid_profiles_always_get_a_label(spark, sf001, odd):
    from mallflow.functions.rules import CATEGORIES

    for folder in (sf001, odd):
        checked = classify(profiles.validate_profiles(spark, folder))
        labels = {r.productCategory for r in checked.where(F.col("reason") == "ok").select("productCategory").distinct().collect()}
        assert labels and labels <= set(CATEGORIES)
