"""Per-user value features from exports that name some columns differently and lack others.

Columns with a role (cancellation, destination, channel) are found by name. Every feature states what it
needs; if the export doesn't provide that, the feature is left out and the others stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.time import elapsed_days, minutes_between
from wayfarer.functions.values import age_group, nz, ratio
from wayfarer.operators.aggregates import aggregate_spec
from wayfarer.operators.quantiles import exact_quantile
from wayfarer.session import materialize

#: How the columns of a role may be called, in lower case.
ROLES = {
    "cancellation": lambda name: "cancel" in name,
    "destination": lambda name: "dest" in name or name in ("to_city", "arrival_city"),
    "channel": lambda name: name in ("device", "device_type", "os", "browser", "source", "utm_source"),
}
FLAGS = ["flight_booked", "hotel_booked", "flight_discount", "hotel_discount", "is_logged_in", "is_mobile"]
MEASURES = ["session_duration_min", "flight_discount_amount", "hotel_discount_amount", "flight_fare_usd",
            "hotel_price_per_room_night_usd", "hotel_total_spend_usd", "nights", "rooms", "base_fare_usd"]
COUNTERS = ["email_opens", "email_clicks", "page_views", "clicks", "events_count"]
HIGH_VALUE_QUANTILE, FREQUENT_QUANTILE = 0.90, 0.75


def find_roles(columns: Sequence[str]) -> dict[str, str]:
    """The column of each role: the first that fits, in the table's own order and whatever its case."""
    found = {role: next((c for c in columns if fits(c.lower())), None) for role, fits in ROLES.items()}
    return {role: column for role, column in found.items() if column}


def _with_measures(export: DataFrame) -> DataFrame:
    """The export with the measures that its columns allow: duration, fare and hotel total."""
    derived = {
        "session_duration_min": (["session_start", "session_end"], lambda: minutes_between("session_start", "session_end")),
        "flight_fare_usd": (["base_fare_usd"], lambda: F.col("base_fare_usd")),
        "hotel_total_spend_usd": (["hotel_price_per_room_night_usd", "nights", "rooms"],
                                  lambda: F.col("hotel_price_per_room_night_usd") * nz("nights") * nz("rooms")),
    }
    return export.withColumns({name: value() for name, (needs, value) in derived.items() if set(needs) <= set(export.columns)})


def _sum_of(present: set[str], *names: str) -> Column:
    total = F.lit(0)
    for name in names:
        total = total + F.col(name) if name in present else total
    return total


def _above(column: str, threshold: float | None) -> Column:
    return F.coalesce(F.col(column) > F.lit(threshold), F.lit(False)).cast("int")


def features_from_export(export: DataFrame) -> DataFrame:
    """One row per ``user_id`` with every value feature that the export's columns allow.

    Names and meanings are those of :func:`~wayfarer.operators.features.features_value`; sums of a renamed
    column keep its name. ``top_device`` is the most frequent channel. Missing rooms or nights have a mean of 0,
    and without fares and hotel totals, revenue is the sum of hotel prices. Nulls are skipped everywhere.
    """
    rows, roles = _with_measures(export), find_roles(export.columns)
    spec = {"session_id": ["nunique"]} | {c: ["sum"] for c in [*FLAGS, *([roles["cancellation"]] if "cancellation" in roles else [])]}
    spec |= {c: ["mean", "sum"] for c in [*MEASURES, *COUNTERS]} | {"session_start": ["min", "max"], "session_end": ["max"], "birthdate": ["min"]}
    # A column may serve two purposes, so the text features have copies of their own.
    texts = {"__destination": roles.get("destination"), "__channel": roles.get("channel")}
    rows = rows.withColumns({name: F.col(c) for name, c in texts.items() if c})
    # Stored once: the latest session end and the two thresholds are read from it.
    users = materialize(aggregate_spec(rows, ["user_id"], spec | {"__destination": ["nunique", "mode"], "__channel": ["mode"]}))
    have = set(users.columns)
    whole = [f"{c}_sum" for c in spec if "sum" in spec[c] and c not in MEASURES]
    users = users.withColumns({c: F.col(c).cast("long") for c in whole if c in have})

    sums = [f"{c}_{f}" for c, fs in spec.items() if c in (*FLAGS, roles.get("cancellation"), *MEASURES, *COUNTERS) for f in fs]
    paid = {"base_fare_usd_sum", "hotel_total_spend_usd_sum"}
    revenue = _sum_of(have, *paid) if paid & have else _sum_of(have, "hotel_price_per_room_night_usd_sum")
    bookings, sessions = _sum_of(have, "flight_booked_sum", "hotel_booked_sum").cast("long"), F.col("session_id_nunique")
    discounts = {"flight_discount_sum", "hotel_discount_sum"}
    first, last, end = "session_start_min", "session_start_max", "__end"
    if "session_end_max" in have:
        users = users.crossJoin(F.broadcast(users.agg(F.max("session_end_max").alias(end))))
    span = elapsed_days(first, last).cast("long")
    age = (elapsed_days("birthdate_min", end) / F.lit(365.25)).cast("int")
    missing_mean = {c: F.lit(0.0) for c in ("nights_mean", "rooms_mean") if c not in have}
    # (name, columns that it needs, value), in the order of the result.
    features = [("user_id", set(), F.col("user_id")), ("sessions_count", set(), sessions)]
    features += [(c, set() if c in missing_mean else {c}, missing_mean.get(c, F.col(c))) for c in sums]
    features += [
        ("booking_count", set(), bookings),
        ("booking_rate", set(), ratio(bookings, sessions)),
        ("discount_usage_rate", discounts & have or discounts, ratio(_sum_of(have, *discounts), sessions)),
        ("total_revenue_usd", set(), revenue.cast("double")),
        ("unique_destinations_count", {"__destination_nunique"}, F.col("__destination_nunique")),
        ("top_destination", {"__destination_mode"}, F.col("__destination_mode")),
        ("first_session", {first}, F.col(first)),
        ("last_session", {last}, F.col(last)),
        ("days_since_last_session", {last, "session_end_max"}, elapsed_days(last, end).cast("long")),
        ("active_span_days", {first}, span),
        ("avg_days_between_sessions", {first}, ratio(span, sessions - 1)),
        ("age", {"birthdate_min", "session_end_max"}, age),
        ("age_group", {"birthdate_min", "session_end_max"}, age_group(age)),
        ("top_device", {"__channel_mode"}, F.col("__channel_mode")),
    ]
    found = users.select(*[value.alias(name) for name, needs, value in features if needs <= have])
    family = F.coalesce((F.col("rooms_mean") > 1) | (F.col("nights_mean") > 4), F.lit(False)).cast("int")
    return found.select("*", family.alias("family_flag"),
                        _above("total_revenue_usd", exact_quantile(found, "total_revenue_usd", HIGH_VALUE_QUANTILE)).alias("high_value_flag"),
                        _above("sessions_count", exact_quantile(found, "sessions_count", FREQUENT_QUANTILE)).alias("frequent_flag"))
