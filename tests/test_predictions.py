"""Booking predictions and recommended airports on a few rows made up for the tests."""

import math

from pyspark.ml import PipelineModel

from tests.test_trips_and_returns import at, rows_of, sessions_of, visit
from wayfarer import jobs
from wayfarer.operators import propensity
from wayfarer.operators.recommendations import known_airports, recommend_airports
from wayfarer.sources.tables import FLIGHTS_SCHEMA


def test_airports_of_similar_travellers_are_recommended(spark):
    trips = {1: "AB", 2: "ABC", 3: "AC", 4: "D", 5: "BX"}
    sessions, flights = [], []
    for user, airports in trips.items():
        for a in airports:
            sessions.append(visit(f"{user}{a}", user, "2023-01-01", trip_id=f"{user}{a}", flight_booked=True))
            flights.append({"trip_id": f"{user}{a}", "destination_airport": a})
    sessions.append(visit("undo", 5, "2023-01-02", trip_id="5X", flight_booked=True, cancellation=True))
    known = known_airports(sessions_of(spark, *sessions, *sessions), rows_of(spark, FLIGHTS_SCHEMA, flights * 2))
    assert {r.user_id: "".join(r.airports) for r in known.collect()} == trips | {5: "B"}
    users = spark.createDataFrame([(1, "Z"), (3, "Z"), (5, "A"), (5, "A")], "user_id long, home_airport string")
    got = {(r.user_id, r["rank"]): (r.airport, r.score) for r in recommend_airports(known, users).collect()}
    ab, ac, bc = 2 / 3, 2 / math.sqrt(6), 1 / math.sqrt(6)
    assert got == {(1, 1): ("C", round(ac + bc, 6)), (3, 1): ("B", round(ab + bc, 6)), (5, 1): ("C", round(bc, 6))}
    assert recommend_airports(known.limit(0), users).collect() == []


def test_a_booking_counts_in_its_month_unless_it_cancels(spark):
    sessions = sessions_of(spark, visit("a", 1, "2023-06-01", flight_booked=True), visit("b", 2, "2023-07-01", hotel_booked=True),
                           visit("c", 3, "2023-06-30T23:59", hotel_booked=True), visit("d", 4, "2023-06-09", hotel_booked=True, cancellation=True))
    users = spark.createDataFrame([(i,) for i in range(1, 6)], "user_id long")
    got = propensity.with_outcome(users, sessions, at("2023-06-01"))
    assert {r.user_id: r.booked for r in got.collect()} == {1: True, 2: False, 3: True, 4: False, 5: False}


def test_a_saved_model_ranks_likely_bookers_first(spark, tmp_path):
    users = spark.createDataFrame([(i, float(i % 10), 1, i % 10 + i % 3 > 6) for i in range(200)], "user_id long, visits double, flat int, booked boolean")
    model = propensity.fit_booking_model(users)
    model.save(str(tmp_path / "model"))
    got, again = ({r.user_id: r.probability for r in propensity.score_users(m, users).collect()} for m in (model, PipelineModel.load(str(tmp_path / "model"))))
    assert got == again and got[3] == got[13]
    assert 0 <= got[0] < 0.1 < 0.9 < got[9] <= 1


def test_jobs_on_small_tables(spark, small_dir):
    scored = jobs.booking_propensity(spark, small_dir).collect()
    assert len({r.user_id for r in scored}) == len(scored) > 0 and all(0 <= r.probability <= 1 for r in scored)
    rows = jobs.destination_recommendations(spark, small_dir)
    assert rows.columns == ["user_id", "rank", "airport", "score"] and 0 < rows.count() == rows.select("user_id", "rank").distinct().count()
