"""Plan shape: pruned scans, no shuffle for the job with small profiles, no Python."""

from mallflow.plans import recommendations, reports
from tests.plan_text import plan_text


def test_job_reads_two_columns_and_does_not_shuffle(spark, sf001):
    plan = plan_text(recommendations.classify_product_category(spark, sf001))
    assert "ReadSchema: struct<key:binary,value:binary>" in plan
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
    assert "EvalPython" not in plan


def test_sql_function_plan_is_the_same_shape(spark, sf001):
    plan = plan_text(recommendations.sql_product_category(spark, sf001))
    assert "BroadcastHashJoin" in plan and "EvalPython" not in plan and "Exchange hashpartitioning" not in plan


def test_large_profile_side_is_not_broadcast(spark, sf001):
    from mallflow.operators import profiles as P
    from mallflow.operators.positions import fence_events
    from mallflow.sources import tables

    before = P.MAX_BROADCAST_ROWS
    try:
        enriched = P.join_profiles(fence_events(tables.messages(spark, sf001)), tables.profiles(spark, sf001), max_broadcast_rows=10)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        plan = plan_text(enriched)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert before == P.MAX_BROADCAST_ROWS
    assert "SortMergeJoin" in plan


def test_per_person_picks_combine_before_the_shuffle(spark, sf001):
    plan = plan_text(reports.first_visit_per_customer(spark, sf001), mode="simple")
    assert "partial_min" in plan
    assert "Window" not in plan


def test_salted_join_equals_plain_join(spark, sf001):
    from mallflow.operators import profiles as P
    from mallflow.operators.positions import fence_events
    from mallflow.sources import tables
    from tests.conftest import rows_of

    fence = fence_events(tables.messages(spark, sf001))
    prof = tables.profiles(spark, sf001)
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        salted = P.join_profiles(fence, prof, max_broadcast_rows=0)
        plan = plan_text(salted, mode="simple")
    finally:
        spark.conf.unset("spark.sql.adaptive.skewJoin.enabled")
    assert "xxhash64" in plan
    plain = fence.join(prof, "customerId")
    assert rows_of(salted.select(*plain.columns)) == rows_of(plain)
