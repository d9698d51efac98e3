"""Queries against the same queries stated in DuckDB SQL, over the same sf0.01 tables."""

from collections import Counter

import pytest

from mallflow.plans import corrections, profiles, quality, recommendations, duckdb_sql as S, reports, tracker, visits
from tests.conftest import normalize, rows_of

CASES = [
    (recommendations.parse_positions_query, S.PARSE_POSITIONS_SQL),
    (recommendations.filter_geofence_query, S.FILTER_GEOFENCE_SQL),
    (recommendations.join_profiles_query, S.JOIN_PROFILES_SQL),
    (recommendations.classify_product_category, S.RECOMMENDATIONS_SQL),
    (recommendations.sql_product_category, S.RECOMMENDATIONS_SQL),
    (recommendations.batch_recommendations, S.RECOMMENDATIONS_SQL),
    (recommendations.estimate_spend, S.ESTIMATE_SPEND_SQL),
    (recommendations.category_by_profile, S.CATEGORY_BY_PROFILE_SQL),
    (recommendations.unmatched_positions, S.UNMATCHED_POSITIONS_SQL),
    (reports.category_counts, S.CATEGORY_COUNTS_SQL),
    (reports.hourly_category_counts, S.HOURLY_CATEGORY_COUNTS_SQL),
    (reports.distinct_visitors_daily, S.DISTINCT_VISITORS_DAILY_SQL),
    (reports.distance_band_counts, S.DISTANCE_BAND_COUNTS_SQL),
    (reports.top_visitors, S.TOP_VISITORS_SQL),
    (reports.offset_gap_report, S.OFFSET_GAP_REPORT_SQL),
    (reports.partition_throughput_minutely, S.PARTITION_THROUGHPUT_MINUTELY_SQL),
    (quality.validate_position_messages, S.VALIDATE_POSITION_MESSAGES_SQL),
    (quality.dedupe_messages, S.DEDUPE_MESSAGES_SQL),
    (profiles.validate_profiles, S.VALIDATE_PROFILES_SQL),
    (profiles.latest_change_per_customer, S.LATEST_CHANGE_PER_CUSTOMER_SQL),
    (profiles.upsert_profiles, S.UPSERT_PROFILES_SQL),
    (profiles.profiles_as_of, S.PROFILES_AS_OF_SQL),
    (profiles.duplicate_profile_ids, S.DUPLICATE_PROFILE_IDS_SQL),
    (tracker.tracker_reading_dedupe, S.TRACKER_READING_DEDUPE_SQL),
    (tracker.encode_positions, S.ENCODE_POSITIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck, sf001, query, sql):
    got = rows_of(query(spark, sf001))
    want = Counter(normalize(tuple(r)) for r in duck.sql(sql).fetchall())
    assert sum(got.values()) == sum(want.values())
    assert got == want

MORE = [
    (reports.footfall_hourly, S.FOOTFALL_HOURLY_SQL),
    (reports.heatmap_grid, S.HEATMAP_GRID_SQL),
    (reports.geofence_radius_sweep, S.GEOFENCE_RADIUS_SWEEP_SQL),
    (reports.parse_client_timestamps, S.PARSE_CLIENT_TIMESTAMPS_SQL),
    (reports.late_message_report, S.LATE_MESSAGE_REPORT_SQL),
    (reports.first_visit_per_customer, S.FIRST_VISIT_PER_CUSTOMER_SQL),
    (reports.first_recommendation_per_day, S.FIRST_RECOMMENDATION_PER_DAY_SQL),
    (reports.customer_last_seen, S.CUSTOMER_LAST_SEEN_SQL),
    (reports.visit_frequency, S.VISIT_FREQUENCY_SQL),
    (reports.spend_band_counts, S.SPEND_BAND_COUNTS_SQL),
    (reports.category_mix_by_age_band, S.CATEGORY_MIX_BY_AGE_BAND_SQL),
    (profiles.profile_demographics, S.PROFILE_DEMOGRAPHICS_SQL),
    (profiles.quarantine_bad_profiles, S.QUARANTINE_BAD_PROFILES_SQL),
    (tracker.tracker_coverage_daily, S.TRACKER_COVERAGE_DAILY_SQL),
    (tracker.readings_vs_messages_reconcile, S.READINGS_VS_MESSAGES_RECONCILE_SQL),
    (recommendations.clean_recommendations, S.CLEAN_RECOMMENDATIONS_SQL),
    (recommendations.backfill_recommendations_range, S.BACKFILL_RECOMMENDATIONS_RANGE_SQL),
    (quality.quarantine_bad_messages, S.QUARANTINE_BAD_MESSAGES_SQL),
    (visits.visit_sessions, S.VISIT_SESSIONS_SQL),
    (visits.dwell_time_daily, S.DWELL_TIME_DAILY_SQL),
    (reports.recommendation_funnel_daily, S.RECOMMENDATION_FUNNEL_DAILY_SQL),
    (profiles.profile_history_versions, S.PROFILE_HISTORY_VERSIONS_SQL),
    (profiles.category_changes_after_updates, S.CATEGORY_CHANGES_AFTER_UPDATES_SQL),
    (recommendations.batch_refresh_recommendations, S.BATCH_REFRESH_RECOMMENDATIONS_SQL),
    (visits.peak_occupancy_daily, S.PEAK_OCCUPANCY_DAILY_SQL),
    (visits.companion_groups, S.COMPANION_GROUPS_SQL),
    (reports.visitor_retention_weekly, S.VISITOR_RETENTION_WEEKLY_SQL),
    (corrections.recommendation_corrections, S.RECOMMENDATION_CORRECTIONS_SQL),
    (corrections.erase_deleted_customers, S.ERASE_DELETED_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("query,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_reports_match_duckdb_sql(spark, duck, sf001, query, sql):
    test_matches_duckdb_sql(spark, duck, sf001, query, sql)


TIME_ZONE_CASES = [
    (reports.hourly_category_counts, S.HOURLY_CATEGORY_COUNTS_SQL),
    (reports.distinct_visitors_daily, S.DISTINCT_VISITORS_DAILY_SQL),
    (visits.dwell_time_daily, S.DWELL_TIME_DAILY_SQL),
    (tracker.encode_positions, S.ENCODE_POSITIONS_SQL),
]


@pytest.mark.parametrize("query,sql", TIME_ZONE_CASES, ids=[c[0].__name__ for c in TIME_ZONE_CASES])
def test_results_do_not_depend_on_session_time_zone(spark, duck, sf001, query, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = rows_of(query(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == Counter(normalize(tuple(r)) for r in duck.sql(sql).fetchall())
