"""Booking journeys, implausible fares, the booking cube and live offers on a few rows made up for the tests."""

import datetime as dt
import os

from tests.test_trips_and_returns import at, rows_of, sessions_of, visit
from wayfarer.operators.booking_cube import booking_cube
from wayfarer.operators.fares import checked_fares, implausible_fares
from wayfarer.operators.journeys import booking_journeys
from wayfarer.sources.tables import FLIGHTS_SCHEMA
from wayfarer.streaming.offers import OFFERS_SCHEMA, run_perk_offers
from wayfarer.streaming.sessions import session_stream


def test_journeys_run_from_booking_to_booking(spark):
    sessions = sessions_of(
        spark, visit("a", 1, "2023-01-01T10:00", page_clicks=3, hotel_discount=True), visit("b", 1, "2023-01-01T12:00", page_clicks=4),
        visit("c", 1, "2023-01-04T09:00", flight_booked=True), visit("d", 1, "2023-01-04T09:00", hotel_booked=True, flight_discount=True),
        visit("e", 1, "2023-01-04T10:00", hotel_booked=True, cancellation=True), visit("f", 1, "2023-01-05"), visit("g", 2, "2023-01-05"),
        visit("h", 3, "2023-01-05T23:00"), visit("i", 3, "2023-01-06T01:00", flight_booked=True))
    got = {r.session_id: tuple(r)[1:] for r in booking_journeys(sessions.unionAll(sessions)).collect()}
    assert got == {"c": (1, at("2023-01-01T10:00"), 3, 8, 2, True), "d": (1, at("2023-01-04T09:00"), 1, 1, 0, False),
                   "i": (3, at("2023-01-05T23:00"), 2, 2, 0, False)}
    assert booking_journeys(sessions.limit(0)).collect() == []


def test_fares_are_compared_with_the_median_per_seat(spark):
    fares = [(1, 100.0), (2, 240.0), (1, 110.0), (1, 1151.0), (1, None), (0, 5.0), (1, float("nan"))]
    flights = rows_of(spark, FLIGHTS_SCHEMA, [{"trip_id": str(i), "seats": s, "base_fare_usd": f} for i, (s, f) in enumerate(fares)] * 2
                      + [{"trip_id": "r", "seats": 1, "base_fare_usd": 7.0, "return_flight_booked": True}],
                      destination_airport="AAA", return_flight_booked=False)
    checked = checked_fares(flights)
    got = {r.return_flight_booked: tuple(r)[2:] for r in implausible_fares(checked).collect()}
    assert got == {False: (4, 115.0, 1, 1151.0), True: (1, 7.0, 0, 0.0)}
    assert [r.trip_id for r in checked.filter("implausible").collect()] == ["3"]


def test_cube_has_every_subtotal(spark):
    ledger = spark.createDataFrame(
        [(1, at("2023-01-05"), "booked", 10.0), (1, at("2023-02-05"), "cancelled", 99.0), (2, at("2023-01-09"), "booked", 5.0), (2, None, "cancelled", 1.0), (9, at("2023-01-09"), "booked", 7.0)],
        "user_id long, booked_at timestamp_ntz, status string, total_usd double")
    users = spark.createDataFrame([(1, None), (2, "X")], "user_id long, home_country string")
    personas = spark.createDataFrame([(1, "Flexer"), (2, "Flexer")], "user_id long, persona string")
    cube = booking_cube(ledger, users, personas)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in cube.collect()}
    january, february = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    assert len(got) == cube.count() == 1 + 2 + 2 + 1 + 3 + 2 + 2 + 3
    assert got["total", None, None, None] == (3, 2, 1, 15.0)
    assert got["home_country", None, None, None] == (2, 1, 1, 10.0) and got["home_country", None, "X", None] == (1, 1, 0, 5.0)
    assert got["month+persona", january, None, "Flexer"] == (2, 2, 0, 15.0) and got["month", february, None, None] == (1, 1, 1, 0.0)
    assert booking_cube(ledger.limit(0), users, personas).collect() == []


def test_offers_are_made_once_however_visits_arrive(spark, tmp_path):
    personas = spark.createDataFrame([(1, "Flexer", "no cancellation fees")], "user_id long, persona string, perk string")
    source, sink, progress = (str(tmp_path / n) for n in ("in", "offers", "progress"))
    first = sessions_of(spark, visit("a", 1, "2023-07-01"), visit("old", 1, "2023-06-30"), visit("a", 1, "2023-07-01"))
    later = sessions_of(spark, visit("a", 1, "2023-07-01"), visit("b", 2, "2023-07-02"), visit("late", 2, "2023-06-01"))
    for batch in (first, later):
        batch.coalesce(1).write.mode("append").parquet(source)
        run_perk_offers(session_stream(spark, source), personas, at("2023-07-01"), sink, progress)
    got = spark.read.schema(OFFERS_SCHEMA).parquet(sink).orderBy("session_id").collect()
    assert [(r.session_id, r.persona, r.perk) for r in got] == [("a", "Flexer", "no cancellation fees"), ("b", "Default", "10% discount")]
    assert os.path.isdir(progress)
