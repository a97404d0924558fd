"""Rule-based personas and perks, and profiles of the resulting groups.

Each active user gets exactly one persona: the first rule that matches, in priority order. The
thresholds are exact quantiles over users, so the rules adapt to the population; null
comparisons never match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.values import count_true, nz
from wayfarer.operators.quantiles import exact_quantiles
from wayfarer.session import materialize

# Personas in priority order with their perks; the last one applies when no rule matches.
PERSONAS = [
    ("Jetsetter", "free hotel night with flight"),
    ("Flexer", "no cancellation fees"),
    ("Lounger", "free hotel meal"),
    ("Packmaster", "free checked bag"),
    ("Bargainer", "exclusive discounts"),
    ("Default", "10% discount"),
]


@dataclass(frozen=True)
class PersonaRules:
    """Quantile levels of the default rules.

    Jetsetter: revenue above ``revenue_q`` and sessions above ``sessions_q``. Flexer: cancellation
    rate above ``cancel_q``. Lounger: mean nights above ``nights_q`` and hotel bookings at least
    ``hotel_q``. Packmaster: children and more than one room on average, or mean checked bags above
    ``bags_q``. Bargainer: discount use above ``discount_q``.
    """

    revenue_q: float = 0.90
    sessions_q: float = 0.75
    cancel_q: float = 0.75
    nights_q: float = 0.75
    hotel_q: float = 0.50
    bags_q: float = 0.75
    discount_q: float = 0.75


def persona_inputs(base: DataFrame) -> DataFrame:
    """Per-user quantities the rules look at, in one aggregation over the base table.

    The base table holds one row per session, so row counts are distinct session counts.
    """
    hotel_spend = F.col("hotel_price_per_room_night_usd") * nz("nights") * nz("rooms")
    return base.groupBy("user_id").agg(
        (nz(F.sum("base_fare_usd")) + nz(F.sum(hotel_spend))).cast("double").alias("revenue"),
        F.count("session_id").alias("sessions"),
        F.avg(F.col("cancellation").cast("double")).alias("cancellation_rate"),
        F.avg("nights").alias("nights_mean"),
        F.avg("rooms").alias("rooms_mean"),
        F.avg("checked_bags").alias("bags_mean"),
        count_true("hotel_booked").alias("hotel_sum"),
        F.bool_or("has_children").alias("kids"),
        F.try_divide((count_true("flight_discount") + count_true("hotel_discount")).cast("double"),
                     F.count("session_id").cast("double")).alias("disc"),
    )


def persona_thresholds(inputs: DataFrame, rules: PersonaRules = PersonaRules()) -> dict[str, float | None]:
    """The quantile thresholds of the rules, exact over users with nulls skipped."""
    wanted = {
        "revenue": rules.revenue_q, "sessions": rules.sessions_q, "cancellation_rate": rules.cancel_q,
        "nights_mean": rules.nights_q, "hotel_sum": rules.hotel_q, "bags_mean": rules.bags_q,
        "disc": rules.discount_q,
    }
    long = inputs.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in wanted
    ])).alias("r")).select("r.*")
    # The quantile of each measure at its own level.
    found = {}
    levels = sorted(set(wanted.values()))
    qs = exact_quantiles(long, "value", levels, by=["measure"])
    for c, q in wanted.items():
        found[c] = qs.get((c,), {}).get(q)
    return found


def _gt(column: str, threshold: float | None) -> Column:
    if threshold is None:
        return F.lit(False)
    return F.coalesce(F.col(column) > F.lit(threshold), F.lit(False))


def _ge(column: str, threshold: float | None) -> Column:
    if threshold is None:
        return F.lit(False)
    return F.coalesce(F.col(column) >= F.lit(threshold), F.lit(False))


def assign_personas(inputs: DataFrame, thresholds: dict[str, float | None]) -> DataFrame:
    """Apply the ordered rules to per-user inputs: one persona and perk per user."""
    t = thresholds
    rules = [
        _gt("revenue", t["revenue"]) & _gt("sessions", t["sessions"]),
        _gt("cancellation_rate", t["cancellation_rate"]),
        _gt("nights_mean", t["nights_mean"]) & _ge("hotel_sum", t["hotel_sum"]),
        F.coalesce(F.col("kids") & (F.col("rooms_mean") > 1), F.lit(False)) | _gt("bags_mean", t["bags_mean"]),
        _gt("disc", t["disc"]),
    ]
    persona = F.when(rules[0], F.lit(PERSONAS[0][0]))
    perk = F.when(rules[0], F.lit(PERSONAS[0][1]))
    for rule, (name, gift) in zip(rules[1:], PERSONAS[1:5]):
        persona = persona.when(rule, F.lit(name))
        perk = perk.when(rule, F.lit(gift))
    persona = persona.otherwise(F.lit(PERSONAS[5][0]))
    perk = perk.otherwise(F.lit(PERSONAS[5][1]))
    return inputs.select("user_id", persona.alias("persona"), perk.alias("perk"))


def persona_assignment(base: DataFrame, rules: PersonaRules = PersonaRules()) -> DataFrame:
    """One persona and perk per user of the base table."""
    inputs = materialize(persona_inputs(base))
    return assign_personas(inputs, persona_thresholds(inputs, rules))


def cluster_sizes(labels: DataFrame, label: str = "persona") -> DataFrame:
    """Members per group."""
    return labels.groupBy(label).agg(F.count(F.lit(1)).alias("users"))


def cluster_numeric_profile(features: DataFrame, labels: DataFrame, label: str = "persona",
                            key: str = "user_id") -> DataFrame:
    """Mean of each numeric feature per group, in long form (group, feature, mean)."""
    num_types = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType)
    cols = [f.name for f in features.schema.fields if isinstance(f.dataType, num_types) and f.name != key]
    joined = features.join(labels.select(key, label), key)
    wide = joined.groupBy(label).agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)])
    return wide.select(label, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("mean")) for i, c in enumerate(cols)
    ])).alias("r")).select(label, "r.feature", "r.mean")


def cluster_category_profile(features: DataFrame, labels: DataFrame, label: str = "persona",
                             key: str = "user_id") -> DataFrame:
    """Most common value of each text feature per group (ties to the lowest; null if all null)."""
    cols = [f.name for f in features.schema.fields if isinstance(f.dataType, T.StringType) and f.name != key]
    joined = features.join(labels.select(key, label), key)
    wide = joined.groupBy(label).agg(*[F.mode(c, deterministic=True).alias(f"m{i}") for i, c in enumerate(cols)])
    return wide.select(label, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("mode")) for i, c in enumerate(cols)
    ])).alias("r")).select(label, "r.feature", "r.mode")
