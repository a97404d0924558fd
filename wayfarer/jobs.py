"""Runnable jobs: each reads the source tables from a folder and returns its result DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame``; ``data_dir`` holds
``sessions.parquet``, ``users.parquet``, ``flights.parquet`` and ``hotels.parquet``. Jobs that write
outputs put them in a fresh folder under the session's checkpoint folder and return the headline
table. The operators they call take DataFrames, so the same logic runs on any source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.clustering.projection import ProjectionModel, fit_projection
from wayfarer.functions.time import ntz_literal
from wayfarer.operators import approx, cohort, distance, fares, features, persona_changes, personas, profiling, reports, retention, subsets, trips
from wayfarer.operators import booking_cube as cube
from wayfarer.operators import journeys, propensity, recommendations
from wayfarer.plans import segmentation as seg
from wayfarer.plans import eda, validation
from wayfarer.session import materialize, scratch_dir
from wayfarer.sources import csv_io
from wayfarer.streaming import offers
from wayfarer.streaming import personas as sp
from wayfarer.streaming import sessions as ss
from wayfarer.streaming import tables as stream_tables
from wayfarer.sources.tables import read_sources, read_table


#: Start of the latest month: jobs that compare two refreshes take the earlier one just before it.
LATEST_MONTH = dt.datetime(2023, 7, 1)
MONTH_BEFORE = dt.datetime(2023, 6, 1)


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.base_table_from(read_sources(spark, data_dir))


def _base_before(spark: SparkSession, data_dir: str, moment: dt.datetime) -> DataFrame:
    """The base table as a refresh at ``moment`` would have built it."""
    tables = read_sources(spark, data_dir)
    return cohort.base_table_from(tables | {"sessions": tables["sessions"].filter(F.col("session_start") < ntz_literal(moment))})


# Extract and subsets

def cohort_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base table and return the written rows."""
    return materialize(_base(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.active_users(read_table(spark, data_dir, "sessions"))


def trips_not_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return subsets.trips_not_cancelled(_base(spark, data_dir))


def trips_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return subsets.trips_cancelled(_base(spark, data_dir))


def demographic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return subsets.demographic_groups(_base(spark, data_dir))


def booking_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return subsets.booking_groups(_base(spark, data_dir))


def surrogate_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return subsets.surrogate_ids(read_table(spark, data_dir, "sessions").select("session_id"))


# Features

def features_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.features_behavior(_base(spark, data_dir))


def features_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.features_segmentation(_base(spark, data_dir))


def features_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.features_value(_base(spark, data_dir))


def features_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.features_activity(_base(spark, data_dir))


def describe_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_features(features.features_value(_base(spark, data_dir)))


# Personas and their profiles

def persona_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the persona table, one row per user_id, and return the written rows."""
    return materialize(personas.persona_assignment(_base(spark, data_dir)))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return personas.cluster_sizes(persona_assignment(spark, data_dir))


def cluster_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _base(spark, data_dir)
    return personas.cluster_numeric_profile(features.features_value(base), personas.persona_assignment(base))


def cluster_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _base(spark, data_dir)
    return personas.cluster_category_profile(features.features_value(base), personas.persona_assignment(base))


def persona_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose persona changed in the latest month."""
    earlier = personas.persona_assignment(_base_before(spark, data_dir, LATEST_MONTH))
    return persona_changes.persona_transitions(earlier, personas.persona_assignment(_base(spark, data_dir)))


def perk_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did offering perks raise bookings in the latest month? Users with odd ids got the offer."""
    assigned = personas.persona_assignment(_base_before(spark, data_dir, LATEST_MONTH))
    converted = persona_changes.bookers(read_table(spark, data_dir, "sessions"), LATEST_MONTH)
    return persona_changes.perk_effect(assigned, converted, treated=F.col("user_id") % 2 != 0)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred active users with the highest revenue."""
    base = materialize(_base(spark, data_dir))
    return persona_changes.top_customers(features.features_value(base), personas.persona_assignment(base))


# Trips, travel and retention

def trip_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger, one row per trip_id, and return the written rows."""
    return materialize(trips.trip_ledger(*[read_table(spark, data_dir, t) for t in ("sessions", "flights", "hotels")]))


def reconcile_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the problems of trips, and write the flights and hotels rows of those trips to quarantine tables."""
    tables = {t: read_table(spark, data_dir, t) for t in ("sessions", "flights", "hotels")}
    problems, folder = materialize(trips.trip_problems(**tables)), scratch_dir(spark, "trip-quarantine")
    for name in ("flights", "hotels"):
        trips.rows_of_trips(tables[name], problems).write.parquet(f"{folder}/{name}")
    return problems


def user_flight_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    positions = distance.airport_positions(read_table(spark, data_dir, "users"), read_table(spark, data_dir, "flights"))
    return distance.user_flight_distance(_base(spark, data_dir), materialize(positions))


def booking_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.booking_journeys(read_table(spark, data_dir, "sessions"))


def booking_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cube of all active users' trips and return the written rows."""
    return materialize(cube.booking_cube(trip_ledger(spark, data_dir), read_table(spark, data_dir, "users"),
                                         personas.persona_assignment(_base(spark, data_dir))))


def implausible_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report implausible fares per destination, and write their flights to a quarantine table."""
    checked = materialize(fares.checked_fares(read_table(spark, data_dir, "flights")))
    checked.filter("implausible").drop("implausible").write.parquet(scratch_dir(spark, "fare-quarantine"))
    return fares.implausible_fares(checked)


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.retention_matrix(read_table(spark, data_dir, "sessions"))


# Profiling

def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_overview(_base(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_values(_base(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_rows(read_sources(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(_base(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_categorical(_base(spark, data_dir))


# Reports

def discount_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_consistency(_base(spark, data_dir))


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conversion_rate(_base(spark, data_dir))


def discount_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_conversion(_base(spark, data_dir))


def daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_sessions(_base(spark, data_dir))


def monthly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_sessions(_base(spark, data_dir))


def bookings_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bookings_by_weekday(_base(spark, data_dir))


def bookings_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bookings_by_hour(_base(spark, data_dir))


def bookings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bookings_by_month(_base(spark, data_dir))


def booking_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.booking_heatmap(_base(spark, data_dir))


def unbooked_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unbooked_engagement(_base(spark, data_dir))


def flight_booking_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flight_booking_trend(_base(spark, data_dir))


def click_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.click_distribution(_base(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.age_histogram(_base(spark, data_dir))


def children_booking_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.children_booking_share(_base(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_destinations(_base(spark, data_dir))


def nights_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.nights_histogram(_base(spark, data_dir))


def lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lead_time_histogram(_base(spark, data_dir))


def priciest_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.priciest_destinations(_base(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_routes(_base(spark, data_dir))


def departures_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.departures_by_month(_base(spark, data_dir))


def nights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.nights_by_month(_base(spark, data_dir))


def top_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_origins(_base(spark, data_dir))


def destination_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.destination_seasonality(_base(spark, data_dir))


# Parsing

def parse_session_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.parsed_session_ends(read_table(spark, data_dir, "sessions"))


# Standardised points, projections and clusterings

def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.segmentation_points(spark, data_dir).scaled


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.pca_project_points(seg.segmentation_points(spark, data_dir))


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.pca_loadings_of(seg.segmentation_points(spark, data_dir))


def pca_variance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.pca_variance_curve_of(seg.segmentation_points(spark, data_dir))


def pca_choose_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.pca_choose_components_of(seg.activity_points(spark, data_dir))


def kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.kmeans_labels(seg.segmentation_points(spark, data_dir)).labels


def gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = seg.segmentation_points(spark, data_dir)
    return seg.gaussian_mixture(pts.scaled, 4, pts.columns)


def ward_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = seg.segmentation_points(spark, data_dir)
    return seg.ward_clusters(pts.scaled, 4, pts.columns)


def dbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.dbscan_labels(seg.segmentation_points(spark, data_dir))


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, labels = seg.persona_labels(spark, data_dir)
    return seg.metrics.silhouette(pts.scaled, labels, pts.columns, label="persona")


def sampled_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, labels = seg.persona_labels(spark, data_dir)
    return seg.metrics.sampled_silhouette(pts.scaled, labels, pts.columns, label="persona")


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, labels = seg.persona_labels(spark, data_dir)
    return seg.metrics.davies_bouldin(pts.scaled, labels, pts.columns, label="persona")


def evaluate_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = seg.segmentation_points(spark, data_dir)
    labels = materialize(seg.dbscan_labels(pts).select("user_id", "cluster"))
    return seg.metrics.evaluate_clustering(pts.scaled, labels, pts.columns)


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.silhouette_sweep_of(seg.segmentation_points(spark, data_dir), scratch_dir(spark, "silhouette-sweep"))


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.elbow_curve_of(seg.segmentation_points(spark, data_dir), scratch_dir(spark, "elbow-curve"))


def k_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.k_selection_report(seg.activity_points(spark, data_dir), scratch_dir(spark, "k-selection"))


def segmentation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.segmentation_run(seg.segmentation_points(spark, data_dir), scratch_dir(spark, "segmentation"))


def cluster_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.cluster_model_scoring(seg.activity_points(spark, data_dir), scratch_dir(spark, "scoring-model"))


def projection_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-dimensional map on the users of the earlier refresh, save it, and place today's users on the saved one."""
    earlier = materialize(features.features_activity(_base_before(spark, data_dir, LATEST_MONTH)))
    path = scratch_dir(spark, "projection-model")
    fit_projection(earlier).save(spark, path)
    return ProjectionModel.load(spark, path).place(features.features_activity(_base(spark, data_dir)))


def booking_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the month before the latest who books, save the model, and score the latest month's users with the saved one."""
    sessions = read_table(spark, data_dir, "sessions")
    earlier, today = (materialize(propensity.with_outcome(features.features_activity(_base_before(spark, data_dir, month)), sessions, month))
                      for month in (MONTH_BEFORE, LATEST_MONTH))
    path = scratch_dir(spark, "booking-model")
    propensity.fit_booking_model(earlier).save(path)
    return propensity.score_users(PipelineModel.load(path), today)


def destination_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write up to five recommended airports per traveller and return the written rows."""
    known = recommendations.known_airports(read_table(spark, data_dir, "sessions"), read_table(spark, data_dir, "flights"))
    return materialize(recommendations.recommend_airports(known, read_table(spark, data_dir, "users"))
                       .repartitionByRange("user_id").sortWithinPartitions("user_id", "rank"))


# Data quality, CSV export and approximate summaries

def validate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_sessions(read_table(spark, data_dir, "sessions"), read_table(spark, data_dir, "users"),
                                        scratch_dir(spark, "validated-sessions"))


def base_table_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_io.round_trip(_base(spark, data_dir), scratch_dir(spark, "base-table-csv"))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_fare_quantiles(read_table(spark, data_dir, "flights"))


def approx_distinct_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_users_daily(read_table(spark, data_dir, "sessions"))


def approx_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_destinations(read_table(spark, data_dir, "flights"))


# Streaming: each job processes the whole session table as a stream and returns the final table

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_dir(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def streaming_session_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ck = _stream_dirs(spark, "stream-session-dedup")
    ss.run_session_dedup(ss.session_stream(spark, ss.table_files(data_dir, "sessions")), sink, ck)
    return spark.read.schema(ss.DEDUP_SCHEMA).parquet(sink)


def streaming_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ck = _stream_dirs(spark, "stream-daily-sessions")
    ss.run_daily_sessions(ss.session_stream(spark, ss.table_files(data_dir, "sessions")), table, ck)
    return stream_tables.read_version(spark, table, ss.DAILY_SCHEMA)


def streaming_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ck = _stream_dirs(spark, "stream-active-users")
    ss.run_active_users(ss.session_stream(spark, ss.table_files(data_dir, "sessions")), table, ck)
    return stream_tables.read_version(spark, table, ss.ACTIVE_SCHEMA)


def streaming_hourly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    table, ck = _stream_dirs(spark, "stream-hourly-conversion")
    ss.run_hourly_conversion(ss.session_stream(spark, ss.table_files(data_dir, "sessions")), table, ck)
    return ss.hourly_conversion(spark, table)


def persona_refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    state, ck = _stream_dirs(spark, "stream-personas")
    stream = ss.session_stream(spark, ss.table_files(data_dir, "sessions"))
    sp.run_persona_refresh(stream, read_table(spark, data_dir, "users"), read_table(spark, data_dir, "flights"),
                           read_table(spark, data_dir, "hotels"), state, ck)
    return sp.current_personas(spark, state)


def live_perk_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer every visit of the latest month the perk of its user's persona, as known before that month."""
    assigned = materialize(personas.persona_assignment(_base_before(spark, data_dir, LATEST_MONTH)))
    sink, ck = _stream_dirs(spark, "stream-perk-offers")
    offers.run_perk_offers(ss.session_stream(spark, ss.table_files(data_dir, "sessions")), assigned, LATEST_MONTH, sink, ck)
    return spark.read.schema(offers.OFFERS_SCHEMA).parquet(sink)


def eda_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda.eda_report_bundle(spark, _base(spark, data_dir), scratch_dir(spark, "eda-report"))


def kmeans_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.segment_profiles(seg.segmentation_points(spark, data_dir))
