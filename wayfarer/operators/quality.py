"""Checks of raw sessions: repeats, unreadable or inverted end times, unknown users, discounts
without amounts; and the split into a clean table and a quarantine table.

Repeat counts are a grouped count combined map-side, so a session copied many times never
reaches one task whole. The user lookup is a salted join: a user holding a large share of rows is
spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.time import parse_session_end
from wayfarer.operators.cohort import DEFAULT_ROWS_PER_TASK
from wayfarer.operators.skew import hot_keys, salted_join

PROBLEMS = ("repeated", "bad_end", "end_before_start", "unknown_user", "discount_no_amount")
BLOCKING = ("bad_end", "end_before_start", "unknown_user")


def checked_sessions(sessions: DataFrame, users: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """One row per distinct session with its parsed end and one boolean column per problem."""
    copies = sessions.groupBy("session_id").agg(F.count(F.lit(1)).alias("__copies"))
    # Rows equal in session_id are copies, so whole-row distinct keeps one per session.
    distinct = sessions.distinct()
    per_user = distinct.groupBy("user_id").agg(F.count(F.lit(1)).alias("__rows"))
    hot = hot_keys(per_user, "user_id", "__rows", rows_per_task)
    known = users.select("user_id").distinct().withColumn("__known", F.lit(True))
    with_user = salted_join(distinct, known, "user_id", "left", hot, spread_by="session_id")
    end = parse_session_end(F.col("session_end"))
    return (with_user.join(copies, "session_id")
            .withColumn("__end", end)
            .select(
                *[F.col(c) for c in sessions.columns],
                F.col("__end").alias("session_end_parsed"),
                (F.col("__copies") > 1).alias("repeated"),
                F.col("__end").isNull().alias("bad_end"),
                F.coalesce(F.col("__end") < F.col("session_start"), F.lit(False)).alias("end_before_start"),
                F.col("__known").isNull().alias("unknown_user"),
                ((F.coalesce(F.col("flight_discount"), F.lit(False)) & F.col("flight_discount_amount").isNull())
                 | (F.coalesce(F.col("hotel_discount"), F.lit(False)) & F.col("hotel_discount_amount").isNull()))
                .alias("discount_no_amount"),
            ))


def session_problems(checked: DataFrame) -> DataFrame:
    """One row per (session_id, problem) that holds."""
    tags = F.array_compact(F.array(*[F.when(F.col(p), F.lit(p)) for p in PROBLEMS]))
    return checked.select("session_id", F.explode(tags).alias("problem"))


def clean_sessions(checked: DataFrame, columns: list[str]) -> DataFrame:
    """Sessions without a blocking problem, one row per session, end time parsed."""
    ok = ~(F.col("bad_end") | F.col("end_before_start") | F.col("unknown_user"))
    return checked.filter(ok).select(
        *[F.col("session_end_parsed").alias("session_end") if c == "session_end" else F.col(c) for c in columns])


def quarantined_sessions(checked: DataFrame, columns: list[str]) -> DataFrame:
    """Sessions with a blocking problem, as stored, with the list of their problems."""
    tags = F.array_compact(F.array(*[F.when(F.col(p), F.lit(p)) for p in PROBLEMS]))
    blocked = F.col("bad_end") | F.col("end_before_start") | F.col("unknown_user")
    return checked.filter(blocked).select(*columns, tags.alias("problems"))
