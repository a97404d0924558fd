"""The active-user cohort and the wide session base table.

The base table holds one row per distinct session of active users after a cutoff, enriched with
the user's profile and one flight and one hotel row of the session's trip.

Plan shape (big side = recent sessions):

1. ``active_users``: count recent rows per user. Partial aggregation combines rows map-side,
   so a user holding a large share of rows costs one row per map task in the shuffle. The
   user-grain result is cached once and read by the hot-user lookup and by the join.
2. Distinct sessions and an inner join with the cohort's user rows on ``user_id``; this both restricts to
   the cohort and attaches the user columns. One shuffle by user serves both steps. If there are hot users,
   copies are combined map-side instead, so a group of copies never reaches one task whole, and those
   users are salted (:mod:`wayfarer.operators.skew`).
3. Left joins with one chosen flight and one chosen hotel row per trip, which share one shuffle by trip.
   Sessions without a trip are keyed by their own session id, so they spread evenly instead of hashing to
   the partition of null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.time import ntz_literal, parse_session_end
from wayfarer.operators.skew import hot_keys, salted_join
from wayfarer.session import materialize
from wayfarer.sources.tables import FLIGHTS_SCHEMA, HOTELS_SCHEMA, SESSIONS_SCHEMA, USERS_SCHEMA

DEFAULT_CUTOFF = dt.datetime(2023, 1, 4)
DEFAULT_MIN_SESSIONS = 7
# Rows of one user that one task may join before the user's rows are split across tasks.
DEFAULT_ROWS_PER_TASK = 2_000_000

SESSION_COLUMNS = [f.name for f in SESSIONS_SCHEMA.fields]
USER_COLUMNS = [f.name for f in USERS_SCHEMA.fields if f.name != "user_id"]
FLIGHT_COLUMNS = [f.name for f in FLIGHTS_SCHEMA.fields if f.name != "trip_id"]
HOTEL_COLUMNS = [f.name for f in HOTELS_SCHEMA.fields if f.name != "trip_id"]
BASE_COLUMNS = (
    SESSION_COLUMNS + USER_COLUMNS + FLIGHT_COLUMNS
    + [c for c in HOTEL_COLUMNS if c != "hotel_per_room_usd"] + ["hotel_price_per_room_night_usd"]
)


def sessions_since(sessions: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Sessions that start strictly after ``cutoff`` (a session exactly at the cutoff is out)."""
    return sessions.filter(F.col("session_start") > ntz_literal(cutoff))


def active_users(sessions: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF,
                 min_sessions: int = DEFAULT_MIN_SESSIONS) -> DataFrame:
    """Users with more than ``min_sessions`` rows after the cutoff, repeated rows counted each time.

    Columns: ``user_id``, ``recent_sessions``.
    """
    return (
        sessions_since(sessions.select("user_id", "session_start", "session_id"), cutoff)
        .filter(F.col("session_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("recent_sessions"))
        .filter(F.col("recent_sessions") > F.lit(min_sessions))
    )


def _latest_first(c: str) -> list[Column]:
    return [F.col(c).desc_nulls_first()]


def _pick_one(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key``: the first under ``order``. Spark limits each group map-side first."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def _best_flights(flights: DataFrame) -> DataFrame:
    order = _latest_first("departure_time") + [F.col(c).asc_nulls_last() for c in FLIGHT_COLUMNS if c != "departure_time"]
    return _pick_one(flights.filter(F.col("trip_id").isNotNull()), "trip_id", order)


def _best_hotels(hotels: DataFrame) -> DataFrame:
    order = _latest_first("check_in_time") + [F.col(c).asc_nulls_last() for c in HOTEL_COLUMNS if c != "check_in_time"]
    return (_pick_one(hotels.filter(F.col("trip_id").isNotNull()), "trip_id", order)
            .withColumnRenamed("hotel_per_room_usd", "hotel_price_per_room_night_usd"))


def trip_details(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """One row per trip with the chosen flight and hotel columns.

    Among a trip's flight x hotel combinations the one kept has the latest departure (a missing
    departure ranks first), then the latest check-in likewise, then the remaining flight columns and
    then the hotel columns ascending with nulls last. Because the departure belongs to the flight and
    the check-in to the hotel, that combination is the best flight joined to the best hotel, so the
    two sides are ranked separately and never multiplied out.
    """
    return _best_flights(flights).join(_best_hotels(hotels), "trip_id", "full")


def base_table(sessions: DataFrame, users: DataFrame, flights: DataFrame, hotels: DataFrame,
               cutoff: dt.datetime = DEFAULT_CUTOFF, min_sessions: int = DEFAULT_MIN_SESSIONS,
               rows_per_task: int = DEFAULT_ROWS_PER_TASK, end_text: str | None = None) -> DataFrame:
    """One row per distinct recent session of an active user, with user, flight and hotel columns.

    ``session_end`` is parsed from text; ``hotel_per_room_usd`` is renamed
    ``hotel_price_per_room_night_usd``. Joined columns are null when nothing matches. ``end_text`` names a further
    column for the text of ``session_end``. A trip's flight and hotel are those of :func:`trip_details`.
    """
    # The cohort (one row per active user) is stored for this call: the hot-user lookup and the join
    # both read it, and a later call sees sessions that were added meanwhile.
    cohort = materialize(active_users(sessions, cutoff, min_sessions))
    cohort_users = cohort.select("user_id").join(users.select("user_id", *USER_COLUMNS), "user_id", "left")
    hot = hot_keys(cohort, "user_id", "recent_sessions", rows_per_task)

    recent = sessions_since(sessions, cutoff).filter(F.col("session_id").isNotNull())
    if hot.isEmpty():
        # No user has more rows, copies included, than a task may join. So copies can meet where the join wants them.
        recent = recent.repartition("user_id")
    with_users = salted_join(recent.distinct(), cohort_users, "user_id", "inner", hot, spread_by="session_id")

    joined = with_users.withColumn("__trip_key", F.coalesce("trip_id", "session_id"))
    for details in (_best_flights(flights), _best_hotels(hotels)):
        # The trip is the only key of equality, or Spark would shuffle the details and the sessions once more.
        same_trip = (F.col("__trip_key") == F.col("__trip")) & F.col("trip_id").isNotNull()
        joined = joined.join(details.withColumnRenamed("trip_id", "__trip"), same_trip, "left").drop("__trip")
    out = [F.col(c) for c in BASE_COLUMNS]
    out[SESSION_COLUMNS.index("session_end")] = parse_session_end(F.col("session_end")).alias("session_end")
    return joined.select(*out, *([F.col("session_end").alias(end_text)] if end_text else []))


def parsed_session_ends(sessions: DataFrame) -> DataFrame:
    """One row per distinct session: the raw ``session_end`` text beside its parsed timestamp."""
    return (sessions.select("session_id", F.col("session_end").alias("session_end_text")).distinct()
            .select("session_id", "session_end_text", parse_session_end(F.col("session_end_text")).alias("session_end")))


def base_table_from(tables: dict[str, DataFrame], **params) -> DataFrame:
    """:func:`base_table` over a dict of the four source tables."""
    return base_table(tables["sessions"], tables["users"], tables["flights"], tables["hotels"], **params)
