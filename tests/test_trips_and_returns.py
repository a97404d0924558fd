"""Trips, retention, flight distances and persona changes on a few rows made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wayfarer.operators import distance, persona_changes, retention, trips
from wayfarer.sources.tables import FLIGHTS_SCHEMA, HOTELS_SCHEMA, SESSIONS_SCHEMA, USERS_SCHEMA


def rows_of(spark, schema, rows, **defaults):
    return spark.createDataFrame([tuple((defaults | r).get(f.name) for f in schema.fields) for r in rows], schema)


def at(text):
    return dt.datetime.fromisoformat(text)


def sessions_of(spark, *rows):
    flags = dict.fromkeys(["flight_discount", "hotel_discount", "flight_booked", "hotel_booked", "cancellation"], False)
    return rows_of(spark, SESSIONS_SCHEMA, rows, page_clicks=1, **flags)


def visit(session, user, start, trip=None, **more):
    return {"session_id": session, "user_id": user, "session_start": at(start), "trip_id": trip} | more


@pytest.fixture(scope="module")
def trip_tables(spark):
    sessions = sessions_of(
        spark,
        # Cancelled later; its first visit has both discounts, of which the hotel's is not offered.
        visit("b", 1, "2023-01-01", "T1", flight_booked=True, hotel_booked=True, flight_discount=True, flight_discount_amount=0.25, hotel_discount_amount=0.5),
        visit("c", 1, "2023-01-03", "T1", flight_booked=True, hotel_booked=True, cancellation=True),
        visit("d", 1, "2023-01-02", "T1", flight_booked=True, hotel_booked=True, cancellation=True),
        visit("d", 1, "2023-01-02", "T1", flight_booked=True, hotel_booked=True, cancellation=True),
        # Two visits at the same time: the lower id opens the trip.
        visit("f", 3, "2023-02-01", "T2", flight_booked=True), visit("e", 2, "2023-02-01", "T2", flight_booked=True),
        # Known by its cancellation only.
        visit("g", 4, "2023-03-01", "T3", hotel_booked=True, cancellation=True),
        visit("h", 5, "2023-03-02"),
    )
    flight = {"destination": "x", "seats": 1}
    flights = rows_of(spark, FLIGHTS_SCHEMA, [
        {"trip_id": "T1", "base_fare_usd": 100.0, "departure_time": at("2023-05-01")}, {"trip_id": "T1", "base_fare_usd": 100.0, "departure_time": at("2023-05-01")},
        {"trip_id": "T4", "base_fare_usd": 1.0}, {"trip_id": "T4", "base_fare_usd": None}, {"trip_id": None}, {"trip_id": None, "seats": 2}], **flight)
    hotels = rows_of(spark, HOTELS_SCHEMA, [
        {"trip_id": "T1", "nights": 2, "rooms": 3, "hotel_per_room_usd": 10.0, "check_in_time": at("2023-05-01"), "check_out_time": at("2023-05-03")},
        {"trip_id": "T3", "nights": -1, "rooms": 1, "hotel_per_room_usd": 10.0}], hotel_name="h")
    return {"sessions": sessions, "flights": flights, "hotels": hotels}


def test_ledger_has_one_row_per_trip(spark, trip_tables):
    got = {r.trip_id: tuple(r)[1:] for r in trips.trip_ledger(**trip_tables).collect()}
    assert got == {
        "T1": (1, at("2023-01-01"), at("2023-01-02"), "cancelled", 75.0, 60.0, 135.0),
        "T2": (2, at("2023-02-01"), None, "booked", 0.0, 0.0, 0.0),
        "T3": (4, None, at("2023-03-01"), "cancelled", 0.0, -10.0, -10.0)}
    twice = trips.trip_ledger(**{k: t.unionAll(t) for k, t in trip_tables.items()})
    assert {r.trip_id: tuple(r)[1:] for r in twice.collect()} == got
    assert trips.trip_ledger(**{k: t.limit(0) for k, t in trip_tables.items()}).collect() == []


def test_trips_are_reconciled_over_three_tables(spark, trip_tables):
    expected = {("T2", "flight_missing"), ("T4", "flight_unbooked"), ("T4", "flight_conflict"), ("T3", "bad_stay"), ("T3", "cancelled_unbooked")}
    problems = trips.trip_problems(**trip_tables)
    assert sorted(map(tuple, problems.collect())) == sorted(expected)
    twice = trips.trip_problems(**{k: t.unionAll(t) for k, t in trip_tables.items()})
    assert sorted(map(tuple, twice.collect())) == sorted(expected)
    assert [r.trip_id for r in trips.rows_of_trips(trip_tables["flights"], problems).collect()] == ["T4", "T4"]


def test_retention_counts_users_by_month_after_the_first(spark):
    visits = [(1, "2022-01-31"), (1, "2022-02-01"), (1, "2022-02-02"), (1, "2023-01-05"), (2, "2022-01-01"), (2, "2023-03-09"), (3, "2023-02-11"), (3, "2023-03-01")]
    got = {r.first_month: tuple(r)[1:] for r in retention.retention_matrix(sessions_of(spark, *[visit(f"s{i}", u, t) for i, (u, t) in enumerate(visits)] * 2)).collect()}
    assert got == {dt.date(2022, 1, 1): (2, 1, *[0] * 10, 2), dt.date(2023, 2, 1): (1, 1, *[None] * 11)}


def test_positions_follow_the_majority_and_distances_the_globe(spark):
    users = rows_of(spark, USERS_SCHEMA, [
        {"home_airport": "AAA", "home_airport_lat": 0.0, "home_airport_lon": 0.0}, {"home_airport": "AAA", "home_airport_lat": 5.0, "home_airport_lon": 5.0},
        {"home_airport": "AAA", "home_airport_lat": None, "home_airport_lon": 5.0}, {"home_airport": "BBB", "home_airport_lat": 1.0, "home_airport_lon": 7.0}])
    flights = rows_of(spark, FLIGHTS_SCHEMA, [
        {"destination_airport": "AAA", "destination_airport_lat": 0.0, "destination_airport_lon": 0.0},
        {"destination_airport": "BBB", "destination_airport_lat": 0.0, "destination_airport_lon": 180.0}])
    positions = distance.airport_positions(users, flights)
    assert sorted(map(tuple, positions.collect())) == [("AAA", 0.0, 0.0), ("BBB", 0.0, 180.0)]
    base = spark.createDataFrame([(1, "AAA", "BBB"), (1, "BBB", "AAA"), (1, "AAA", "AAA"), (1, "AAA", "ZZZ"), (2, None, "AAA")],
                                 "user_id long, origin_airport string, destination_airport string")
    got = {r.user_id: tuple(r)[1:] for r in distance.user_flight_distance(base, positions).collect()}
    assert got == {1: (pytest.approx(math.pi * 6371 * 2 / 3), 3), 2: (None, 0)}


def test_persona_changes_and_perk_effect(spark):
    names = ["Flexer"] * 6 + ["Lounger"] * 2
    old = spark.createDataFrame([(i, p, "perk") for i, p in enumerate(names)], "user_id long, persona string, perk string")
    new = spark.createDataFrame([(0, "Flexer", ""), (1, "Lounger", ""), (99, "Flexer", "")], "user_id long, persona string, perk string")
    assert list(map(tuple, persona_changes.persona_transitions(old, new).collect())) == [(1, "Flexer", "Lounger")]
    start = at("2023-07-01")
    sessions = sessions_of(
        spark, visit("a", 1, "2023-07-01", hotel_booked=True), visit("b", 3, "2023-07-02", flight_booked=True), visit("c", 0, "2023-07-02", flight_booked=True),
        visit("d", 2, "2023-06-30", flight_booked=True), visit("e", 4, "2023-07-05", flight_booked=True, cancellation=True), visit("f", 1, "2023-07-09", hotel_booked=True))
    effect = persona_changes.perk_effect(old, persona_changes.bookers(sessions, start), treated=(F.col("user_id") % 2 == 1) & (F.col("persona") == "Flexer"))
    got = {r.persona: tuple(r)[1:] for r in effect.collect()}
    assert got["Flexer"] == pytest.approx((3, 3, 2 / 3, 1 / 3, 1 / 3, (1 / 3) / math.sqrt(0.25 * 2 / 3)))
    assert got["Lounger"] == (0, 2, None, 0.0, None, None)


def test_top_customers_are_ranked_by_cents(spark):
    features = spark.createDataFrame([(3, 10.004, 1, "x"), (2, 10.001, 2, None), (1, 9.0, 3, "y"), (4, 50.0, 4, "z")],
                                     "user_id long, total_revenue_usd double, sessions_count long, top_destination string")
    people = features.select("user_id", F.lit("Default").alias("persona"), F.lit("10% discount").alias("perk"))
    got = persona_changes.top_customers(features, people, count=3).collect()
    assert [tuple(r)[:5] for r in got] == [(1, 4, 50.0, 4, "z"), (2, 2, 10.0, 2, None), (3, 3, 10.0, 1, "x")]
