"""Column expressions: session-end parsing and elapsed-time arithmetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wayfarer.functions.time import elapsed_days, minutes_between, parse_session_end, weekday_name

CASES = [
    ("2023-01-02 03:04:05", dt.datetime(2023, 1, 2, 3, 4, 5)),
    ("  2023-01-02 03:04:05\t", dt.datetime(2023, 1, 2, 3, 4, 5)),
    ("2023-01-02 03:04:05.5", dt.datetime(2023, 1, 2, 3, 4, 5, 500000)),
    ("2023-01-02 03:04:05.123456", dt.datetime(2023, 1, 2, 3, 4, 5, 123456)),
    ("2023-01-02T03:04:05", dt.datetime(2023, 1, 2, 3, 4, 5)),
    ("01/02/2023 03:04:05", dt.datetime(2023, 1, 2, 3, 4, 5)),
    ("2023-02-30 10:00:00", None),
    ("2023-01-02 24:00:00", None),
    ("2023-01-02 10:00:60", None),
    ("0000-00-00 00:00:00", None),
    ("2023-01-02T03:04:05.1", None),
    ("2023-01-02 03:04:05.1234567", None),
    ("unknown", None),
    ("N/A", None),
    ("", None),
    ("   ", None),
    (None, None),
]


def test_parse_session_end(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = {r["i"]: r["p"] for r in df.select("i", parse_session_end(F.col("t")).alias("p")).collect()}
    for i, (text, want) in enumerate(CASES):
        assert got[i] == want, text


def test_elapsed_days_round_down_and_minutes_keep_fractions(spark):
    rows = [(dt.datetime(2023, 1, 1, 0), dt.datetime(2023, 1, 2, 20)),
            (dt.datetime(2023, 1, 1, 4), dt.datetime(2023, 1, 1, 0)),
            (dt.datetime(2023, 1, 1, 0), dt.datetime(2023, 1, 1, 0, 0, 30))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = df.select(elapsed_days("a", "b").alias("d"), minutes_between("a", "b").alias("m")).collect()
    assert [r["d"] for r in got] == [1, -1, 0]
    assert [r["m"] for r in got] == pytest.approx([2640.0, -240.0, 0.5])


def test_weekday_names_are_full_english(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 2 + i),) for i in range(7)], "t timestamp_ntz")
    assert [r["w"] for r in df.select(weekday_name("t").alias("w")).collect()] == [
        "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir):
    from wayfarer import jobs

    def snapshot():
        users = sorted(tuple(r) for r in jobs.active_users(spark, small_dir).collect())
        hours = sorted(tuple(r) for r in jobs.bookings_by_hour(spark, small_dir).collect())
        ages = sorted((r["user_id"], r["age"]) for r in jobs.features_activity(spark, small_dir).collect())
        return users, hours, ages

    original = spark.conf.get("spark.sql.session.timeZone")
    utc = snapshot()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
