"""Hand-computed feature values on a small made-up booking history with awkward cases: a cancelled
trip, trips without hotels, a hotel without a flight, a check-out before the check-in, a user with
no trips and a user without a birthdate."""

import datetime as dt

import pytest

from wayfarer.operators import cohort, features

D = dt.datetime


def _tables(spark):
    # Made-up sessions: (id, user, trip, start, minutes, clicks, flight, hotel, cancelled).
    sessions = [
        ("s1", 1, "t1", D(2023, 3, 1, 10), 10, 10, True, True, False),
        ("s2", 1, "t1", D(2023, 3, 5, 10), 20, 20, True, True, True),
        ("s3", 1, "t2", D(2023, 4, 1, 10), 30, 30, True, False, False),
        ("s4", 1, "t3", D(2023, 5, 1, 10), 20, 20, True, False, False),
        ("s5", 2, None, D(2023, 6, 1, 12), 5, 5, False, False, False),
        ("s6", 3, "t4", D(2023, 7, 1, 8), 15, 15, False, True, False),
    ]
    srows = [(sid, uid, trip, start, (start + dt.timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S"), clicks,
              False, False, None, None, fb, hb, canc)
             for sid, uid, trip, start, m, clicks, fb, hb, canc in sessions]
    s = spark.createDataFrame(srows, cohort.SESSIONS_SCHEMA)
    users = spark.createDataFrame([
        (1, D(1999, 7, 1), "F", True, True, "c", "city", "AAA", 1.0, 2.0, D(2020, 1, 1)),
        (2, None, "M", False, False, "c", "city", "AAA", 1.0, 2.0, D(2020, 1, 1)),
        (3, D(1960, 1, 1), "M", True, False, "c", "city", "AAA", 1.0, 2.0, D(2020, 1, 1)),
    ], cohort.USERS_SCHEMA)
    flights = spark.createDataFrame([
        ("t1", "AAA", "rome", "FCO", 1, True, D(2023, 3, 8, 9), None, 1, "air", 1.0, 2.0, 300.0),
        ("t2", "AAA", "oslo", "OSL", 1, False, D(2023, 4, 1, 8), None, 0, "air", 1.0, 2.0, 200.0),
        ("t3", "AAA", "oslo", "OSL", 1, False, D(2023, 5, 11, 10), None, 0, "air", 1.0, 2.0, 100.0),
    ], cohort.FLIGHTS_SCHEMA)
    hotels = spark.createDataFrame([
        ("t1", "H - Rome", 3, 2, D(2023, 3, 8, 15), D(2023, 3, 11, 11), 100.0),
        ("t4", "H - Bergen", 0, 1, D(2023, 7, 2, 15), D(2023, 7, 2, 11), 80.0),
    ], cohort.HOTELS_SCHEMA)
    return cohort.base_table(s, users, flights, hotels, cutoff=D(2022, 12, 31), min_sessions=0)


@pytest.fixture(scope="module")
def base(spark):
    return _tables(spark).cache()


def _by_user(df):
    return {r["user_id"]: r for r in df.collect()}


def test_behavior_features(base):
    u = _by_user(features.features_behavior(base))
    assert [(u[i]["num_trips"], u[i]["num_flights"], u[i]["num_hotels"]) for i in (1, 2, 3)] == [
        (3, 4, 2), (0, 0, 0), (1, 0, 1)]
    assert u[1]["multi_booking_rate"] == pytest.approx(1 / 3) and u[2]["multi_booking_rate"] is None
    assert u[3]["multi_booking_rate"] == 0
    assert u[1]["avg_trip_duration_days"] == 2 and u[2]["avg_trip_duration_days"] is None
    assert u[3]["avg_trip_duration_days"] == -1
    assert [u[i]["total_hotel_spend"] for i in (1, 2, 3)] == [400, 0, -80]
    assert u[1]["avg_lead_time_days"] == pytest.approx(4.25)
    assert u[1]["lead_time_variability"] == pytest.approx(4.787136, abs=1e-6)
    assert u[2]["avg_lead_time_days"] is None and u[3]["lead_time_variability"] is None
    assert [u[i]["click_to_booking_ratio"] for i in (1, 2, 3)] == pytest.approx([26.666658, 5_000_000, 14.999985])
    assert [u[i]["last_trip_recency_days"] for i in (1, 2, 3)] == [113, None, 0]


def test_segmentation_features(base):
    u = _by_user(features.features_segmentation(base))
    assert [u[i]["total_hotel_spend"] for i in (1, 2, 3)] == [800, 0, -80]
    assert [u[i]["last_trip_recency_days"] for i in (1, 2, 3)] == [113, 9999, 0]
    assert u[2]["age_bucket_under_25"] == 1
    assert all(v is not None for r in u.values() for v in r)


def test_value_features(base):
    u = _by_user(features.features_value(base))
    assert [(u[i]["total_revenue_usd"], u[i]["booking_rate"]) for i in (1, 2, 3)] == [(2100, 1.5), (0, 0), (0, 1)]
    assert [u[i]["top_destination"] for i in (1, 2, 3)] == ["oslo", None, None]
    assert [(u[i]["age"], u[i]["age_group"]) for i in (1, 2, 3)] == [(24, "25-34"), (None, None), (63, "55-64")]
    assert u[1]["avg_days_between_sessions"] == pytest.approx(20.333333, abs=1e-6)
    assert u[2]["avg_days_between_sessions"] is None and u[3]["avg_days_between_sessions"] is None
    assert [(u[i]["family_flag"], u[i]["high_value_flag"], u[i]["frequent_flag"]) for i in (1, 2, 3)] == [
        (1, 1, 1), (0, 0, 0), (0, 0, 0)]
