"""Bookings by month, home country and persona with every subtotal, as one table for a dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.time import month_start

DIMENSIONS = ["month", "home_country", "persona"]


def booking_cube(ledger: DataFrame, users: DataFrame, personas: DataFrame) -> DataFrame:
    """Trips, users, cancelled trips and revenue for each choice of dimensions, from none to all three.

    Counts the trips of ``ledger`` with a booking time whose users have a persona. ``level`` names a row's
    dimensions, such as ``month+persona``, or is ``total``; the others are null there. An unknown home country
    is a null of its own. Revenue leaves out cancelled trips. No trips give no row.

    Trips are summed per user first, so the subtotals multiply those rows and not the trips.
    """
    cancelled = F.col("status") == "cancelled"
    per_user = (ledger.filter("booked_at is not null").groupBy("user_id", month_start("booked_at").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(cancelled).alias("cancelled"),
        F.sum(F.when(cancelled, 0.0).otherwise(F.col("total_usd"))).alias("revenue"))
        .join(personas.select("user_id", "persona"), "user_id")
        .join(users.select("user_id", "home_country"), "user_id", "left"))
    chosen = F.concat_ws("+", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])
    cube = per_user.cube(*DIMENSIONS).agg(
        chosen.alias("level"), F.sum("trips").alias("trips"), F.count_distinct("user_id").alias("users"),
        F.sum("cancelled").alias("cancelled_trips"), F.sum("revenue").alias("revenue_usd"))
    level = F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level")
    return cube.select(level, *DIMENSIONS, "trips", "users", "cancelled_trips", "revenue_usd")
