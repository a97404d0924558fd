"""Each job against a statement of the same result in DuckDB, on the small and the odd tables."""

import pytest

from tests.compare import assert_same, duck
from wayfarer import jobs
from wayfarer.operators import features_sql as fs
from wayfarer.operators import reports_sql as rs

B = rs.with_base

CASES = {
    "cohort_base_table": (jobs.cohort_base_table, rs.base_sql(), ["session_id"]),
    "active_users": (jobs.active_users, rs.ACTIVE_USERS_SQL, ["user_id"]),
    "parse_session_end": (jobs.parse_session_end, rs.PARSE_SESSION_END_SQL, ["session_id"]),
    "trips_not_cancelled": (jobs.trips_not_cancelled, B(rs.TRIPS_NOT_CANCELLED_SQL), ["session_id"]),
    "trips_cancelled": (jobs.trips_cancelled, B(rs.TRIPS_CANCELLED_SQL), ["session_id"]),
    "demographic_groups": (jobs.demographic_groups, B(rs.DEMOGRAPHIC_GROUPS_SQL), ["group_name", "session_id"]),
    "booking_groups": (jobs.booking_groups, B(rs.BOOKING_GROUPS_SQL), ["session_id"]),
    "conversion_rate": (jobs.conversion_rate, B(rs.CONVERSION_RATE_SQL), None),
    "discount_conversion": (jobs.discount_conversion, B(rs.DISCOUNT_CONVERSION_SQL), ["discount_type", "discounted"]),
    "discount_consistency": (jobs.discount_consistency, B(rs.DISCOUNT_CONSISTENCY_SQL), ["discount_type"]),
    "daily_sessions": (jobs.daily_sessions, B(rs.DAILY_SESSIONS_SQL), ["day"]),
    "monthly_sessions": (jobs.monthly_sessions, B(rs.MONTHLY_SESSIONS_SQL), ["month_start"]),
    "bookings_by_weekday": (jobs.bookings_by_weekday, B(rs.BOOKINGS_BY_WEEKDAY_SQL), ["weekday"]),
    "bookings_by_hour": (jobs.bookings_by_hour, B(rs.BOOKINGS_BY_HOUR_SQL), ["hour"]),
    "bookings_by_month": (jobs.bookings_by_month, B(rs.BOOKINGS_BY_MONTH_SQL), ["month"]),
    "booking_heatmap": (jobs.booking_heatmap, B(rs.BOOKING_HEATMAP_SQL), ["weekday_index", "hour"]),
    "unbooked_engagement": (jobs.unbooked_engagement, B(rs.UNBOOKED_ENGAGEMENT_SQL), ["session_id"]),
    "flight_booking_trend": (jobs.flight_booking_trend, B(rs.FLIGHT_BOOKING_TREND_SQL), ["month_start"]),
    "click_distribution": (jobs.click_distribution, B(rs.CLICK_DISTRIBUTION_SQL), ["flight_booked"]),
    "age_histogram": (jobs.age_histogram, B(rs.AGE_HISTOGRAM_SQL), ["bin", "flight_booked"]),
    "children_booking_share": (jobs.children_booking_share, B(rs.CHILDREN_BOOKING_SHARE_SQL),
                               ["has_children", "flight_booked"]),
    "top_destinations": (jobs.top_destinations, B(rs.TOP_DESTINATIONS_SQL), ["rank"]),
    "nights_histogram": (jobs.nights_histogram, B(rs.NIGHTS_HISTOGRAM_SQL), ["bin"]),
    "lead_time_histogram": (jobs.lead_time_histogram, B(rs.LEAD_TIME_HISTOGRAM_SQL), ["bin"]),
    "priciest_destinations": (jobs.priciest_destinations, B(rs.PRICIEST_DESTINATIONS_SQL), ["rank"]),
    "top_routes": (jobs.top_routes, B(rs.TOP_ROUTES_SQL), ["rank"]),
    "departures_by_month": (jobs.departures_by_month, B(rs.DEPARTURES_BY_MONTH_SQL), ["month"]),
    "nights_by_month": (jobs.nights_by_month, B(rs.NIGHTS_BY_MONTH_SQL), ["month"]),
    "top_origins": (jobs.top_origins, B(rs.TOP_ORIGINS_SQL), ["dest_rank", "origin_rank"]),
    "destination_seasonality": (jobs.destination_seasonality, B(rs.DESTINATION_SEASONALITY_SQL),
                                ["month", "destination"]),
    "duplicate_rows": (jobs.duplicate_rows, rs.DUPLICATE_ROWS_SQL, ["table_name"]),
    "missing_values": (jobs.missing_values, B(rs.MISSING_VALUES_SQL), ["column_name"]),
    "describe_numeric": (jobs.describe_numeric, B(rs.DESCRIBE_NUMERIC_SQL), ["column_name"]),
    "describe_categorical": (jobs.describe_categorical, B(rs.DESCRIBE_CATEGORICAL_SQL), ["column_name"]),
    "features_behavior": (jobs.features_behavior, B(fs.FEATURES_BEHAVIOR_SQL), ["user_id"]),
    "features_segmentation": (jobs.features_segmentation, B(fs.FEATURES_SEGMENTATION_SQL), ["user_id"]),
    "features_value": (jobs.features_value, B(fs.FEATURES_VALUE_SQL), ["user_id"]),
    "features_activity": (jobs.features_activity, B(fs.FEATURES_ACTIVITY_SQL), ["user_id"]),
    "persona_assignment": (jobs.persona_assignment, B(fs.PERSONA_ASSIGNMENT_SQL), ["user_id"]),
    "cluster_sizes": (jobs.cluster_sizes, B(fs.CLUSTER_SIZES_SQL), ["persona"]),
    "cluster_numeric_profile": (jobs.cluster_numeric_profile, B(fs.CLUSTER_NUMERIC_PROFILE_SQL),
                                ["persona", "feature"]),
    "cluster_category_profile": (jobs.cluster_category_profile, B(fs.CLUSTER_CATEGORY_PROFILE_SQL),
                                 ["persona", "feature"]),
    "describe_user_features": (jobs.describe_user_features, B(fs.DESCRIBE_USER_FEATURES_SQL), ["column_name"]),
    "validate_sessions": (jobs.validate_sessions, rs.VALIDATE_SESSIONS_SQL, ["session_id", "problem"]),
    "approx_top_destinations": (jobs.approx_top_destinations, rs.APPROX_TOP_DESTINATIONS_SQL, ["rank"]),
    "base_table_csv_roundtrip": (jobs.base_table_csv_roundtrip, rs.base_sql(), ["session_id"]),
}


@pytest.mark.parametrize("name", ["cohort_base_table", "features_value", "persona_assignment"])
def test_small_tables(spark, small_dir, name):
    job, sql, key = CASES[name]
    assert_same(job(spark, small_dir), duck(small_dir, sql), key)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    job, sql, key = CASES[name]
    assert_same(job(spark, odd_dir), duck(odd_dir, sql), key)


def test_hot_users_are_salted_without_changing_the_result(spark, odd_dir):
    from wayfarer.operators.cohort import base_table_from
    from wayfarer.sources.tables import read_sources

    # A tiny per-task budget makes every active user hot, so all rows go through the salted path.
    salted = base_table_from(read_sources(spark, odd_dir), rows_per_task=3)
    assert_same(salted, duck(odd_dir, rs.base_sql()), ["session_id"])
