"""What happens to personas over time: changes between two refreshes, and the effect of offering perks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wayfarer.functions.time import ntz_literal
from wayfarer.functions.values import booked, ratio


def persona_transitions(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """(user_id, old_persona, new_persona) of users who stand in both refreshes with different personas."""
    old = earlier.select("user_id", F.col("persona").alias("old_persona"))
    new = later.select("user_id", F.col("persona").alias("new_persona"))
    return old.join(new, "user_id").filter("old_persona <> new_persona")


def bookers(sessions: DataFrame, start: dt.datetime, end: dt.datetime | None = None) -> DataFrame:
    """Distinct user ids with a session from ``start`` on (and before ``end``) that booked and cancelled nothing."""
    during = sessions.filter(F.col("session_start") >= ntz_literal(start))
    if end is not None:
        during = during.filter(F.col("session_start") < ntz_literal(end))
    return during.filter(booked() & ~F.col("cancellation")).select("user_id").distinct()


def perk_effect(personas: DataFrame, converted: DataFrame, treated: Column) -> DataFrame:
    """Per persona, compare users who were offered their perk with those who weren't.

    ``personas`` has one row per user, ``converted`` the distinct ids of users who then booked, and
    ``treated`` says who got the offer. ``z_score`` is that of the pooled test of two proportions. A rate is
    null for an empty group; so are ``lift`` and ``z_score`` then, and ``z_score`` if all or none booked.
    """
    outcomes = personas.join(converted.withColumn("converted", F.lit(True)), "user_id", "left").select(
        "persona", treated.alias("treated"), F.coalesce("converted", F.lit(False)).alias("converted"))
    counts = outcomes.groupBy("persona").agg(
        F.count_if("treated").alias("treated_users"), F.count_if(~F.col("treated")).alias("control_users"),
        F.count_if(F.col("treated") & F.col("converted")).alias("t"), F.count_if(~F.col("treated") & F.col("converted")).alias("c"))
    users = F.col("treated_users") + F.col("control_users")
    pooled = (F.col("t") + F.col("c")) / users
    spread = F.sqrt(pooled * (1 - pooled) * (ratio(F.lit(1), "treated_users") + ratio(F.lit(1), "control_users")))
    return (counts.withColumns({"treated_rate": ratio("t", "treated_users"), "control_rate": ratio("c", "control_users")})
            .withColumn("lift", F.col("treated_rate") - F.col("control_rate"))
            .withColumn("z_score", F.when((F.col("t") + F.col("c") > 0) & (F.col("t") + F.col("c") < users), F.col("lift") / spread))
            .drop("t", "c"))


def top_customers(features: DataFrame, personas: DataFrame, count: int = 100) -> DataFrame:
    """The ``count`` users with the highest revenue in cents, best first, with persona and perk; ties go to the lower id."""
    revenue = F.round("total_revenue_usd", 2).alias("total_revenue_usd")
    order = [F.col("total_revenue_usd").desc(), F.col("user_id")]
    best = features.select("user_id", revenue, "sessions_count", "top_destination").orderBy(*order).limit(count)
    # Only the few rows of the report are numbered in one task.
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.join(personas, "user_id").select(
        "rank", "user_id", "total_revenue_usd", "sessions_count", "top_destination", "persona", "perk").orderBy("rank")
