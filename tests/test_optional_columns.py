"""Feature profiles pick up optional session columns when the base table has them."""

import pytest
from pyspark.sql import functions as F

from wayfarer import jobs
from wayfarer.operators import features


@pytest.fixture(scope="module")
def extended(spark, small_dir):
    base = jobs.cohort_base_table(spark, small_dir)
    return base.select(
        "*",
        (F.col("page_clicks") * 10.0).alias("flight_distance_km"),
        F.col("flight_booked").alias("is_logged_in"),
        (F.col("page_clicks") % 3).alias("email_opens"),
        F.when(F.col("page_clicks") % 2 == 0, "mobile").otherwise("desktop").alias("device"),
        (F.col("page_clicks") * 1.5).alias("session_duration"),
        F.col("home_country").alias("country"),
        F.when(F.col("hotel_booked"), "stay").otherwise("flight").alias("trip_type"),
        F.col("session_start").alias("booking_date"),
    ).cache()


def test_behavior_adds_mean_distance(extended):
    out = features.features_behavior(extended)
    assert out.columns[-1] == "avg_km_flown"
    pdf = out.toPandas().set_index("user_id")
    raw = extended.select("user_id", "flight_distance_km").toPandas().groupby("user_id")["flight_distance_km"].mean()
    assert pdf["avg_km_flown"].sort_index().tolist() == pytest.approx(raw.sort_index().tolist())


def test_value_adds_flags_measures_and_device(extended):
    out = features.features_value(extended)
    assert out.columns[-4:] == ["is_logged_in_sum", "email_opens_mean", "email_opens_sum", "top_device"]
    pdf = out.toPandas().set_index("user_id").sort_index()
    raw = extended.select("user_id", "is_logged_in", "email_opens", "device").toPandas()
    assert pdf["is_logged_in_sum"].tolist() == raw.groupby("user_id")["is_logged_in"].sum().sort_index().tolist()
    modes = raw.groupby("user_id")["device"].agg(lambda s: sorted(s.value_counts()[lambda v: v == v.max()].index)[0])
    assert pdf["top_device"].tolist() == modes.sort_index().tolist()


def test_activity_adds_duration_countries_trip_types_and_booking_months(extended):
    out = features.features_activity(extended)
    extra = ["avg_session_duration", "total_session_duration", "n_unique_countries", "n_unique_trip_types",
             "bookings_per_month", "first_booking", "last_booking", "days_active"]
    assert out.columns[-len(extra):] == extra
    pdf = out.toPandas().set_index("user_id").sort_index()
    raw = extended.select("user_id", "trip_type", "booking_date").toPandas()
    assert pdf["n_unique_trip_types"].tolist() == raw.groupby("user_id")["trip_type"].nunique().sort_index().tolist()
    months = raw.assign(m=raw["booking_date"].dt.to_period("M")).groupby("user_id")["m"].nunique()
    assert pdf["bookings_per_month"].tolist() == months.sort_index().tolist()
