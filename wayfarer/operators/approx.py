"""Approximate summaries with bounded memory per group, merged map-side.

- Fare quantiles per airport use ``percentile_approx``: each returned value is a fare of the
  group whose rank is within ``n / accuracy`` of the requested rank.
- Distinct visitors per day use HyperLogLog++ (``approx_count_distinct``).
- The most booked destinations are exact grouped counts ranked by a distributed top-k; an exact
  count is within any error bound and costs one partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_fare_quantiles(flights: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per destination airport: exact row count and approximate median, 90th and 99th percentile fare."""
    rows = flights.filter(F.col("base_fare_usd").isNotNull() & F.col("destination_airport").isNotNull())
    q = F.percentile_approx("base_fare_usd", list(QUANTILES), accuracy)
    return (rows.groupBy("destination_airport")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("destination_airport", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99")))


def approx_distinct_users_daily(sessions: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per calendar day: exact distinct sessions and estimated distinct users.

    The two are counted apart: counted together, every single session would carry a sketch of its users.
    """
    days = sessions.select(F.to_date("session_start").alias("day"), "session_id", "user_id")
    users = days.groupBy(F.col("day").alias("__day")).agg(F.approx_count_distinct("user_id", relative_error).alias("users"))
    return (days.groupBy("day").agg(F.count_distinct("session_id").alias("sessions"))
            .join(users, F.col("day").eqNullSafe(F.col("__day"))).select("day", "sessions", "users"))


def approx_top_destinations(flights: DataFrame, k: int = 20) -> DataFrame:
    """The k destinations with the most flight rows (exact text; nulls left out), ranked."""
    counts = (flights.filter(F.col("destination").isNotNull()).groupBy("destination")
              .agg(F.count(F.lit(1)).alias("flights")))
    top = counts.orderBy(F.col("flights").desc(), F.col("destination")).limit(k)
    w = Window.orderBy(F.col("flights").desc(), F.col("destination"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "destination", "flights")
