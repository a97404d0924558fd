"""The visits that lead up to each booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.time import elapsed_days
from wayfarer.functions.values import booked


def booking_journeys(sessions: DataFrame) -> DataFrame:
    """One row per booking with the visits before it, back to but without the user's previous booking.

    Columns: ``session_id`` and ``user_id`` of the booking; ``first_visit``; ``visits``, the booking included;
    their ``clicks``; whole ``days`` from the first visit to the booking; and ``discount_before``, whether an
    earlier visit of the journey offered a discount. Cancelling sessions are left out, repeated sessions
    count once, and the session id decides between equal start times.

    Each user's days are cut into pieces that end with a booking or with the day. Only these pieces are then
    joined across days, so an account with very many visits is spread over as many tasks as it has days.
    """
    visits = (sessions.filter(~F.col("cancellation") & F.col("session_id").isNotNull())
              .select("session_id", "user_id", "session_start", "page_clicks", booked().alias("booked"),
                      (F.col("flight_discount") | F.col("hotel_discount")).alias("discount"))
              .dropDuplicates(["session_id"]).withColumn("day", F.to_date("session_start")))
    within_day = Window.partitionBy("user_id", "day").orderBy("session_start", "session_id").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (visits.withColumn("piece", F.coalesce(F.count_if("booked").over(within_day), F.lit(0)))
              .groupBy("user_id", "day", "piece").agg(
                  F.min("session_start").alias("first_visit"), F.count(F.lit(1)).alias("visits"), F.sum("page_clicks").alias("clicks"),
                  F.coalesce(F.bool_or(F.col("discount") & ~F.col("booked")), F.lit(False)).alias("discount"),
                  F.max(F.when(F.col("booked"), F.struct("session_id", "session_start"))).alias("booking")))
    across_days = Window.partitionBy("user_id").orderBy("day", "piece").rowsBetween(Window.unboundedPreceding, -1)
    journeys = (pieces.withColumn("journey", F.count("booking").over(across_days)).groupBy("user_id", "journey").agg(
        F.max("booking").alias("booking"), F.min("first_visit").alias("first_visit"), F.sum("visits").alias("visits"),
        F.sum("clicks").alias("clicks"), F.bool_or("discount").alias("discount_before")))
    return journeys.filter("booking is not null").select(
        "booking.session_id", "user_id", "first_visit", "visits", "clicks",
        elapsed_days("first_visit", "booking.session_start").cast("long").alias("days"), "discount_before")
