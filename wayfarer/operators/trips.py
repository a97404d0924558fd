"""One row per trip: a ledger of bookings and cancellations, and the checks that keep its sources in agreement.

A trip appears in three tables: in the sessions that book or cancel it, in ``flights`` and in ``hotels``.
Both operators reduce each table to one row per trip with map-side aggregations first, so repeated rows and
trips with very many sessions cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.values import nz
from wayfarer.operators.cohort import trip_details

LEDGER_COLUMNS = ["trip_id", "user_id", "booked_at", "cancelled_at", "status", "flight_usd", "hotel_usd", "total_usd"]


def _after_discount(offered: str, amount: str) -> Column:
    """The share of a price that is left to pay."""
    return 1 - F.when(F.col(offered), nz(amount)).otherwise(0.0)


def trip_ledger(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """One row per trip that a session names: who booked it and when, whether it was cancelled, and its value.

    A trip belongs to its opening session, the earliest that isn't a cancellation; if all are, the earliest of
    them, and ``booked_at`` is null. The lower session id decides between equal times. ``cancelled_at`` is the
    first cancellation. The amounts are those of the trip's current flight and hotel row (see
    :func:`~wayfarer.operators.cohort.trip_details`) after the opening session's discounts. A row or a price
    that is missing counts as 0, and cancelled trips keep their amounts.
    """
    opening = F.struct("cancellation", "session_start", "session_id")
    session = F.struct("user_id", "session_start", "cancellation", _after_discount("flight_discount", "flight_discount_amount").alias("flight_share"),
                       _after_discount("hotel_discount", "hotel_discount_amount").alias("hotel_share"))
    trips = (sessions.filter(F.col("trip_id").isNotNull()).groupBy("trip_id")
             .agg(F.min_by(session, opening).alias("s"), F.min(F.when(F.col("cancellation"), F.col("session_start"))).alias("cancelled_at")))
    flight = nz(F.col("base_fare_usd") * F.col("s.flight_share")).cast("double")
    hotel = nz(F.col("hotel_price_per_room_night_usd") * F.col("nights") * F.col("rooms") * F.col("s.hotel_share")).cast("double")
    return (trips.join(trip_details(flights, hotels), "trip_id", "left")
            .withColumns({"user_id": F.col("s.user_id"), "booked_at": F.when(~F.col("s.cancellation"), F.col("s.session_start")),
                          "status": F.when(F.col("cancelled_at").isNull(), "booked").otherwise("cancelled"),
                          "flight_usd": flight, "hotel_usd": hotel, "total_usd": flight + hotel})
            .select(LEDGER_COLUMNS))


def _booking_facts(sessions: DataFrame) -> DataFrame:
    """What sessions say about each trip; facts of the other tables are null."""
    return sessions.select("trip_id", F.col("flight_booked").alias("flight_named"), F.col("hotel_booked").alias("hotel_named"),
                           F.col("cancellation").alias("cancelled"), (~F.col("cancellation")).alias("opened"))


def _detail_facts(rows: DataFrame, kind: str, bad: Column) -> DataFrame:
    """Whether a detail table has the trip, with the extremes of its rows' hashes: they differ if any rows do."""
    whole = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in rows.columns])
    return rows.select("trip_id", F.lit(True).alias(f"{kind}_found"), whole.alias(f"{kind}_row"), bad.alias("bad_stay"))


def trip_problems(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """(trip_id, problem) wherever sessions, flights and hotels disagree about a trip.

    - ``flight_missing``, ``hotel_missing``: a session booked it, but the table has no row for it.
    - ``flight_unbooked``, ``hotel_unbooked``: the table has it, but no session booked it.
    - ``flight_conflict``, ``hotel_conflict``: its rows differ (exact copies don't).
    - ``bad_stay``: a hotel row has less than one night, or ends before it starts.
    - ``cancelled_unbooked``: it was cancelled, but no other session names it.

    The three tables are reconciled by one union and one aggregation per trip, not by outer joins. Rows
    without a trip are left out.
    """
    bad = (F.col("nights") < 1) | (F.col("check_out_time") < F.col("check_in_time"))
    facts = (_booking_facts(sessions)
             .unionByName(_detail_facts(flights, "flight", F.lit(False)), allowMissingColumns=True)
             .unionByName(_detail_facts(hotels, "hotel", bad), allowMissingColumns=True))
    flags = ["flight_named", "hotel_named", "cancelled", "opened", "flight_found", "hotel_found", "bad_stay"]
    trips = facts.filter(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(
        *[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in flags],
        *[F.coalesce(F.min(f"{kind}_row") < F.max(f"{kind}_row"), F.lit(False)).alias(f"{kind}_conflict") for kind in ("flight", "hotel")])
    problems = {"bad_stay": F.col("bad_stay"), "cancelled_unbooked": F.col("cancelled") & ~F.col("opened")}
    for kind in ("flight", "hotel"):
        named, found = F.col(f"{kind}_named"), F.col(f"{kind}_found")
        problems |= {f"{kind}_missing": named & ~found, f"{kind}_unbooked": found & ~named, f"{kind}_conflict": F.col(f"{kind}_conflict")}
    listed = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in problems.items()]))
    return trips.select("trip_id", F.explode(listed).alias("problem"))


def rows_of_trips(rows: DataFrame, trips: DataFrame) -> DataFrame:
    """The rows whose trip is in ``trips``, repeated rows included."""
    return rows.join(trips.select("trip_id").distinct(), "trip_id", "left_semi")
