"""Cohort boundaries and the choice of flight and hotel per trip, on small made-up tables."""

import datetime as dt

from wayfarer.operators import cohort
from wayfarer.sources.tables import read_sources

D = dt.datetime
CUT = D(2023, 1, 4)


def _session(sid, user, start, trip=None):
    return (sid, user, trip, start, None, 1, False, False, None, None, False, False, False)


def _flight(trip, dep, fare):
    return (trip, "AAA", "x", "XXX", 1, False, dep, None, 0, "air", 0.0, 0.0, fare)


def test_cohort_edges_and_trip_choice(spark):
    rows = []
    # User 1: seven sessions after the cutoff (out). User 2: eight (in).
    rows += [_session(f"a{i}", 1, CUT + dt.timedelta(hours=i + 1)) for i in range(7)]
    rows += [_session(f"b{i}", 2, CUT + dt.timedelta(hours=i + 1)) for i in range(8)]
    # User 3: eight sessions a second after midnight of the cutoff or later, plus one exactly at it.
    rows += [_session(f"c{i}", 3, CUT + dt.timedelta(seconds=1 + i)) for i in range(8)]
    rows.append(_session("c-midnight", 3, CUT))
    # User 4 has no users row; its trips test the flight choice.
    rows += [_session(f"d{i}", 4, CUT + dt.timedelta(days=1, hours=i), trip=f"t{i % 3}") for i in range(8)]
    rows.append(rows[-1])  # a repeated row counts for the cohort but yields one base row
    sessions = spark.createDataFrame(rows, cohort.SESSIONS_SCHEMA)
    users = spark.createDataFrame([(u, None, "F", False, False, "c", "x", "AAA", 0.0, 0.0, D(2020, 1, 1))
                                   for u in (1, 2, 3)], cohort.USERS_SCHEMA)
    flights = spark.createDataFrame([
        _flight("t0", D(2023, 2, 1), 100.0), _flight("t0", D(2023, 3, 1), 200.0),  # later departure wins
        _flight("t1", D(2023, 2, 1), 100.0), _flight("t1", None, 50.0),  # a missing departure wins
    ], cohort.FLIGHTS_SCHEMA)
    hotels = spark.createDataFrame([], cohort.HOTELS_SCHEMA)

    active = {r["user_id"]: r["recent_sessions"] for r in cohort.active_users(sessions).collect()}
    assert active == {2: 8, 3: 8, 4: 9}

    base = cohort.base_table(sessions, users, flights, hotels, rows_per_task=4)
    got = {r["session_id"]: r for r in base.collect()}
    assert len(got) == 8 + 8 + 8
    assert "c-midnight" not in got and not any(k.startswith("a") for k in got)
    fares = {r["trip_id"]: r["base_fare_usd"] for r in got.values() if r["user_id"] == 4}
    assert fares == {"t0": 200.0, "t1": 50.0, "t2": None}
    unmatched = got["d2"]
    assert unmatched["birthdate"] is None and unmatched["gender"] is None and unmatched["hotel_name"] is None


def test_a_later_run_sees_replaced_sessions(spark, tmp_path):
    def write(users):
        rows = [_session(f"{u}-{i}", u, CUT + dt.timedelta(hours=i + 1)) for u in users for i in range(8)]
        spark.createDataFrame(rows, cohort.SESSIONS_SCHEMA).write.mode("overwrite").parquet(str(tmp_path / "sessions"))

    def users_found():
        base = cohort.base_table(spark.read.parquet(str(tmp_path / "sessions")), *[
            spark.createDataFrame([], s) for s in (cohort.USERS_SCHEMA, cohort.FLIGHTS_SCHEMA, cohort.HOTELS_SCHEMA)])
        return {r["user_id"] for r in base.select("user_id").distinct().collect()}

    write([1, 2])
    assert users_found() == {1, 2}
    write([2, 3, 4])
    assert users_found() == {2, 3, 4}


def test_sessions_are_shuffled_once_by_user_and_once_by_trip(spark, small_dir):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        base = cohort.base_table_from(read_sources(spark, small_dir))
        plan = base._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # Sessions by user and by trip; the cohort, the users, the flights and the hotels once each.
    assert plan.count("Exchange hashpartitioning") == 6


def test_text_of_session_end_stays_beside_the_parsed_time(spark):
    rows = [_session(f"s{i}", 1, CUT + dt.timedelta(hours=i + 1)) for i in range(8)]
    sessions = spark.createDataFrame([r[:4] + ("unreadable",) + r[5:] for r in rows], cohort.SESSIONS_SCHEMA)
    users, flights, hotels = (spark.createDataFrame([], s) for s in (cohort.USERS_SCHEMA, cohort.FLIGHTS_SCHEMA, cohort.HOTELS_SCHEMA))
    base = cohort.base_table(sessions, users, flights, hotels, end_text="text")
    assert base.columns == [*cohort.BASE_COLUMNS, "text"]
    assert {tuple(r) for r in base.select("session_end", "text").collect()} == {(None, "unreadable")}
