"""Airports for travellers to discover, judged by where users with similar trips went.

Most travellers know few airports, so many know the same ones. Scores depend on the known airports alone:
they are computed once per set of airports and then handed to everyone who knows that set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.session import materialize


def known_airports(sessions: DataFrame, flights: DataFrame) -> DataFrame:
    """(user_id, airports): the sorted destinations of each user's flight bookings that nobody cancelled."""
    trips = sessions.filter("trip_id is not null")
    booked = trips.filter("flight_booked").select("user_id", "trip_id").distinct()
    kept = booked.join(trips.filter("cancellation").select("trip_id").distinct(), "trip_id", "left_anti")
    return (kept.join(flights.select("trip_id", "destination_airport").distinct(), "trip_id")
            .groupBy("user_id").agg(F.array_sort(F.collect_set("destination_airport")).alias("airports")))


def recommend_airports(known: DataFrame, users: DataFrame, count: int = 5) -> DataFrame:
    """(user_id, rank, airport, score): up to ``count`` airports that the user neither knows nor lives at.

    The likeness of two airports is the number of users who know both over the geometric mean of those who know
    each. An airport's score is its likeness to all that the user knows, to six decimals; ties go to the lower
    code, and airports without any likeness are left out. Users may repeat in ``users`` with the same home.
    """
    known = materialize(known)
    groups = materialize(known.groupBy("airports").agg(F.count(F.lit(1)).alias("n")))
    one = groups.select("airports", "n", F.explode("airports").alias("a"))
    both = one.select("a", "n", F.explode("airports").alias("b")).groupBy("a", "b").agg(F.sum("n").alias("n"))
    each = both.filter("a = b")
    likeness = materialize(both.filter("a <> b").join(each.select("a", F.col("n").alias("n_a")), "a").join(each.select("b", F.col("n").alias("n_b")), "b")
                           .select("a", "b", (F.col("n") / F.sqrt(F.col("n_a") * F.col("n_b"))).alias("likeness")))
    scores = (one.join(likeness, "a").filter(~F.array_contains("airports", F.col("b")))
              .groupBy("airports", "b").agg(F.round(F.sum("likeness"), 6).alias("score")).filter("score > 0"))
    place = F.row_number().over(Window.partitionBy("airports").orderBy(F.desc("score"), "b"))
    # One more than wanted, in case that the user lives at one of them.
    best = (scores.withColumn("place", place).filter(F.col("place") <= count + 1)
            .groupBy("airports").agg(F.array_sort(F.collect_list(F.struct("place", F.col("b").alias("airport"), "score"))).alias("best")))
    homes = users.groupBy("user_id").agg(F.min("home_airport").alias("home"))
    away = F.filter("best", lambda x: ~x["airport"].eqNullSafe(F.col("home")))
    return (known.join(best, "airports").join(homes, "user_id", "left")
            .select("user_id", F.posexplode(F.slice(away, 1, count)).alias("at", "x"))
            .select("user_id", (F.col("at") + 1).alias("rank"), "x.airport", "x.score"))
