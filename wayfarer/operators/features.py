"""Per-user features from the session base table, in four named profiles.

- :func:`features_behavior`: travel, spend, engagement and demographic features; nulls kept.
- :func:`features_segmentation`: the behaviour features made null-free, plus total spend, age
  buckets and family intensity. This is the input of the clustering jobs.
- :func:`features_value`: revenue, booking and discount rates, destinations, recency, age group
  and value flags against population quantiles.
- :func:`features_activity`: activity totals and averages with nulls as zero.

Every profile is one ``groupBy("user_id").agg(...)`` over the base table, so Spark combines rows
map-side before the shuffle (a user with a huge share of sessions costs one partial row per task).
The only second level is the per-trip flag in ``multi_booking_rate``. Table-wide maxima (the
latest check-out, the latest session end) are one-row aggregates joined by broadcast.

The base table repeats a trip's flight and hotel columns on every session of the trip, so money
sums count a trip once per session, as the profiles define them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.time import elapsed_days, minutes_between, ntz_literal
from wayfarer.functions.values import age_group, count_true, mean_flag, nz
from wayfarer.operators.quantiles import exact_quantiles
from wayfarer.session import materialize

DEFAULT_AS_OF = dt.datetime(2023, 8, 1)


def _ts(value: dt.datetime) -> Column:
    return ntz_literal(value)


def _div(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def present(df: DataFrame, names: list[str]) -> list[str]:
    """The names, in the given order, that are columns of ``df`` (for optional inputs)."""
    return [n for n in names if n in df.columns]


def first_present(df: DataFrame, names: list[str]) -> str | None:
    """The first column of ``df``, in its own order, that has one of the names."""
    return next((c for c in df.columns if c.lower() in names), None)


# Optional inputs used when a session table carries them; the output gains the matching columns.
OPTIONAL_FLAGS = ["is_logged_in", "is_mobile"]
OPTIONAL_MEASURES = ["email_opens", "email_clicks", "page_views", "clicks", "events_count"]
DEVICE_COLUMNS = ["device", "device_type", "os", "browser", "source", "utm_source"]


def _table_max(users: DataFrame, column: str, alias: str) -> DataFrame:
    """A one-row table with the maximum of a per-user column, joined to every user by broadcast."""
    return F.broadcast(users.agg(F.max(column).alias(alias)))


def _behavior_aggregates(base: DataFrame, as_of: dt.datetime, with_rooms: bool) -> DataFrame:
    """Per-user sums in one pass over the base table, through a (user, trip) level.

    The first level groups by (user, trip) so each trip's "any flight and any hotel booked" flag is
    known; the second level adds up the first level's sums and counts per user. Both levels combine
    map-side, and the base table is read once.
    """
    stay_days = elapsed_days("check_in_time", "check_out_time")
    lead_days = elapsed_days("session_start", "departure_time").cast("double")
    age_days = elapsed_days("birthdate", _ts(as_of))
    hotel_row_spend = nz("hotel_price_per_room_night_usd") * nz(stay_days)
    if with_rooms:
        hotel_row_spend = hotel_row_spend * F.col("rooms")
    minutes = minutes_between("session_start", "session_end")
    per_trip = base.groupBy("user_id", "trip_id").agg(
        (F.bool_or("flight_booked") & F.bool_or("hotel_booked")).alias("both"),
        count_true("flight_booked").alias("n_flights"),
        count_true("hotel_booked").alias("n_hotels"),
        F.sum(F.col("cancellation").cast("double")).alias("cancel_sum"), F.count("cancellation").alias("cancel_n"),
        F.sum(stay_days).alias("stay_sum"), F.count(stay_days).alias("stay_n"),
        F.sum("flight_discount_amount").alias("flight_spend"),
        F.sum(hotel_row_spend).alias("hotel_spend"),
        F.count("session_id").alias("sessions"),
        F.sum(minutes).alias("minutes_sum"), F.count(minutes).alias("minutes_n"),
        F.sum("page_clicks").alias("clicks_sum"), F.count("page_clicks").alias("clicks_n"),
        F.sum(lead_days).alias("lead_sum"), F.sum(lead_days * lead_days).alias("lead_sq"),
        F.count(lead_days).alias("lead_n"),
        F.max("check_out_time").alias("last_checkout"),
        F.sum(age_days).alias("age_sum"), F.count(age_days).alias("age_n"),
        F.max(F.col("married").cast("int")).alias("married"),
        F.max(F.col("has_children").cast("int")).alias("has_children"),
        F.sum(F.col("flight_discount").cast("double")).alias("fd_sum"), F.count("flight_discount").alias("fd_n"),
        F.sum(F.col("hotel_discount").cast("double")).alias("hd_sum"), F.count("hotel_discount").alias("hd_n"),
        F.sum(nz("flight_discount_amount") + nz("hotel_discount_amount")).alias("disc_sum"),
    )
    lead_n, lead_sum = F.sum("lead_n"), F.sum("lead_sum")
    lead_var = F.try_divide(F.sum("lead_sq") - lead_sum * lead_sum / lead_n, (lead_n - 1).cast("double"))
    return per_trip.groupBy("user_id").agg(
        F.count("trip_id").alias("num_trips"),
        F.sum("n_flights").alias("num_flights"),
        F.sum("n_hotels").alias("num_hotels"),
        F.try_divide(F.sum("cancel_sum"), F.sum("cancel_n").cast("double")).alias("cancellation_rate"),
        F.try_divide(F.sum("stay_sum").cast("double"), F.sum("stay_n").cast("double")).alias("avg_trip_duration_days"),
        F.avg(F.when(F.col("trip_id").isNotNull(), F.col("both").cast("double"))).alias("multi_booking_rate"),
        nz(F.sum("flight_spend")).cast("double").alias("total_flight_spend"),
        F.sum("hotel_spend").cast("double").alias("total_hotel_spend"),
        # The base table holds one row per session, so counting rows counts distinct sessions.
        F.sum("sessions").alias("num_sessions"),
        F.try_divide(F.sum("minutes_sum"), F.sum("minutes_n").cast("double")).alias("avg_session_duration"),
        F.try_divide(F.sum("clicks_sum").cast("double"), F.sum("clicks_n").cast("double")).alias("avg_clicks_per_session"),
        F.sum("clicks_sum").alias("__clicks"),
        F.try_divide(lead_sum, lead_n.cast("double")).alias("avg_lead_time_days"),
        F.when(lead_n > 1, F.sqrt(F.greatest(lead_var, F.lit(0.0)))).alias("lead_time_variability"),
        F.max("last_checkout").alias("__last_checkout"),
        (F.try_divide(F.sum("age_sum").cast("double"), F.sum("age_n").cast("double")) / F.lit(365.25)).alias("age"),
        F.max("married").alias("married"),
        F.max("has_children").alias("has_children"),
        F.try_divide(F.sum("fd_sum"), F.sum("fd_n").cast("double")).alias("flight_discount_usage_rate"),
        F.try_divide(F.sum("hd_sum"), F.sum("hd_n").cast("double")).alias("hotel_discount_usage_rate"),
        F.try_divide(F.sum("disc_sum"), F.sum("sessions").cast("double")).alias("avg_discount_amount"),
    )


BEHAVIOR_COLUMNS = [
    "user_id", "num_trips", "num_flights", "num_hotels", "cancellation_rate", "avg_trip_duration_days",
    "multi_booking_rate", "total_flight_spend", "total_hotel_spend", "avg_spend_per_trip",
    "hotel_vs_flight_ratio", "num_sessions", "avg_session_duration", "avg_clicks_per_session",
    "click_to_booking_ratio", "avg_lead_time_days", "lead_time_variability", "last_trip_recency_days",
    "age", "married", "has_children", "flight_discount_usage_rate", "hotel_discount_usage_rate",
    "avg_discount_amount",
]


def _behavior(base: DataFrame, as_of: dt.datetime, epsilon: float, with_rooms: bool) -> DataFrame:
    # The user-grain table is stored once: the table-wide latest check-out is read from it.
    aggs = materialize(_behavior_aggregates(base, as_of, with_rooms))
    latest = _table_max(aggs, "__last_checkout", "__table_last_checkout")
    spend = F.col("total_flight_spend") + F.col("total_hotel_spend")
    eps = F.lit(epsilon)
    return (
        aggs.crossJoin(latest)
        .withColumn("avg_spend_per_trip", _div(spend, F.col("num_trips")))
        .withColumn("hotel_vs_flight_ratio", _div(F.col("total_hotel_spend"), spend + eps))
        .withColumn("click_to_booking_ratio", _div(F.col("__clicks"), F.col("num_trips") + eps))
        .withColumn("last_trip_recency_days",
                    elapsed_days("__last_checkout", "__table_last_checkout").cast("bigint"))
    )


def features_behavior(base: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-user behaviour features; nulls are kept where a feature has no input.

    When the base table has ``flight_distance_km``, ``avg_km_flown`` (its mean) is added at the end.
    """
    out = _behavior(base, as_of, epsilon=1e-6, with_rooms=False).select(*BEHAVIOR_COLUMNS)
    if "flight_distance_km" in base.columns:
        km = base.groupBy("user_id").agg(F.avg("flight_distance_km").alias("avg_km_flown"))
        out = out.join(km, "user_id", "left")
    return out


SEGMENTATION_EXTRA = [
    "total_spend", "age_bucket_under_25", "age_bucket_25_40", "age_bucket_40_60", "age_bucket_60_plus",
    "family_travel_intensity",
]
SEGMENTATION_COLUMNS = BEHAVIOR_COLUMNS + SEGMENTATION_EXTRA
RECENCY_FILL = 9999


def features_segmentation(base: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Null-free per-user features for clustering.

    Differences from :func:`features_behavior`: epsilons are 1e-9; hotel spend is also multiplied
    by rooms (a row with no rooms adds nothing); ``total_spend`` is flight plus hotel spend; every null
    becomes 0 except ``last_trip_recency_days``, which becomes 9999; age buckets come from the filled
    age, so a missing birthdate counts as under 25; ``family_travel_intensity`` is
    ``has_children * num_trips``.
    """
    df = _behavior(base, as_of, epsilon=1e-9, with_rooms=True)
    df = df.withColumn("total_hotel_spend", nz("total_hotel_spend").cast("double"))
    spend = F.col("total_flight_spend") + F.col("total_hotel_spend")
    df = (
        df.withColumn("avg_spend_per_trip", _div(spend, F.col("num_trips")))
        .withColumn("hotel_vs_flight_ratio", _div(F.col("total_hotel_spend"), spend + F.lit(1e-9)))
        .withColumn("total_spend", spend)
    )
    filled = []
    for c in BEHAVIOR_COLUMNS + ["total_spend"]:
        if c == "user_id":
            filled.append(F.col(c))
        elif c == "last_trip_recency_days":
            filled.append(F.coalesce(F.col(c), F.lit(RECENCY_FILL).cast("bigint")).alias(c))
        else:
            dtype = df.schema[c].dataType.simpleString()
            filled.append(F.coalesce(F.col(c), F.lit(0).cast(dtype)).alias(c))
    df = df.select(*filled)
    age = F.col("age")
    return df.select(
        *BEHAVIOR_COLUMNS, "total_spend",
        (age < 25).cast("int").alias("age_bucket_under_25"),
        ((age >= 25) & (age < 40)).cast("int").alias("age_bucket_25_40"),
        ((age >= 40) & (age < 60)).cast("int").alias("age_bucket_40_60"),
        (age >= 60).cast("int").alias("age_bucket_60_plus"),
        (F.col("has_children").cast("bigint") * F.col("num_trips")).alias("family_travel_intensity"),
    )


FLAG_SUMS = ["flight_booked", "hotel_booked", "flight_discount", "hotel_discount", "cancellation"]
VALUE_MEASURES = [
    "session_duration_min", "flight_discount_amount", "hotel_discount_amount", "flight_fare_usd",
    "hotel_price_per_room_night_usd", "hotel_total_spend_usd", "nights", "rooms", "base_fare_usd",
]
VALUE_COLUMNS = (
    ["user_id", "sessions_count"] + [f"{f}_sum" for f in FLAG_SUMS]
    + [f"{m}_{s}" for m in VALUE_MEASURES for s in ("mean", "sum")]
    + ["booking_count", "booking_rate", "discount_usage_rate", "total_revenue_usd",
       "unique_destinations_count", "top_destination", "first_session", "last_session",
       "days_since_last_session", "active_span_days", "avg_days_between_sessions", "age", "age_group",
       "family_flag", "high_value_flag", "frequent_flag"]
)
HIGH_VALUE_QUANTILE = 0.90
FREQUENT_QUANTILE = 0.75


def value_base(base: DataFrame) -> DataFrame:
    """The base table with the per-row measures the value profile aggregates."""
    return base.select(
        "*",
        minutes_between("session_start", "session_end").alias("session_duration_min"),
        F.col("base_fare_usd").alias("flight_fare_usd"),
        (F.col("hotel_price_per_room_night_usd") * nz("nights") * nz("rooms")).alias("hotel_total_spend_usd"),
    )


def _value_optional_aggregates(rows: DataFrame) -> list[tuple[Column, str]]:
    """Aggregates for optional session columns: flag sums, measure means and sums, the top device."""
    out = [(count_true(f).alias(f"{f}_sum"), f"{f}_sum") for f in present(rows, OPTIONAL_FLAGS)]
    for m in present(rows, OPTIONAL_MEASURES):
        out.append((F.avg(F.col(m).cast("double")).alias(f"{m}_mean"), f"{m}_mean"))
        out.append((nz(F.sum(F.col(m).cast("double"))).alias(f"{m}_sum"), f"{m}_sum"))
    device = first_present(rows, DEVICE_COLUMNS)
    if device:
        out.append((F.mode(device, deterministic=True).alias("top_device"), "top_device"))
    return out


def value_optional_columns(base: DataFrame) -> list[str]:
    """Names of the extra value features the base table's optional columns provide."""
    return [name for _, name in _value_optional_aggregates(base)]


def features_value_unflagged(base: DataFrame) -> DataFrame:
    """Value features without the population flags (``high_value_flag``, ``frequent_flag``)."""
    rows = value_base(base)
    aggs = [F.count("session_id").alias("sessions_count")]
    aggs += [count_true(f).alias(f"{f}_sum") for f in FLAG_SUMS]
    for m in VALUE_MEASURES:
        aggs.append(F.avg(F.col(m).cast("double")).alias(f"{m}_mean"))
        aggs.append(nz(F.sum(F.col(m).cast("double"))).alias(f"{m}_sum"))
    aggs += [
        F.count_distinct("destination").alias("unique_destinations_count"),
        F.mode("destination", deterministic=True).alias("top_destination"),
        F.min("session_start").alias("first_session"),
        F.max("session_start").alias("last_session"),
        F.min("birthdate").alias("__birthdate"),
        F.max("session_end").alias("__last_end"),
    ]
    extra = _value_optional_aggregates(rows)
    aggs += [a for a, _ in extra]
    # The user-grain table is stored once: the table-wide latest session end is read from it.
    per_user = materialize(rows.groupBy("user_id").agg(*aggs))
    table_end = _table_max(per_user, "__last_end", "__table_end")
    span = elapsed_days("first_session", "last_session")
    age = (elapsed_days("__birthdate", "__table_end") / F.lit(365.25)).cast("int")
    booking_count = F.col("flight_booked_sum") + F.col("hotel_booked_sum")
    return (
        per_user.crossJoin(table_end)
        .withColumn("booking_count", booking_count)
        .withColumn("booking_rate", _div(booking_count, F.col("sessions_count")))
        .withColumn("discount_usage_rate",
                    _div(F.col("flight_discount_sum") + F.col("hotel_discount_sum"), F.col("sessions_count")))
        .withColumn("total_revenue_usd", F.col("flight_fare_usd_sum") + F.col("hotel_total_spend_usd_sum"))
        .withColumn("days_since_last_session", elapsed_days("last_session", "__table_end").cast("bigint"))
        .withColumn("active_span_days", span.cast("bigint"))
        .withColumn("avg_days_between_sessions", _div(span, F.col("sessions_count") - 1))
        .withColumn("age", age)
        .withColumn("age_group", age_group(F.col("age")))
        .withColumn("family_flag", F.coalesce((F.col("rooms_mean") > 1) | (F.col("nights_mean") > 4),
                                              F.lit(False)).cast("int"))
    )


def _above(column: str, threshold: float | None) -> Column:
    if threshold is None:
        return F.lit(0)
    return F.coalesce(F.col(column) > F.lit(threshold), F.lit(False)).cast("int")


def features_value(base: DataFrame) -> DataFrame:
    """Per-user value features with ``high_value_flag`` (revenue above the users' 0.90 quantile)
    and ``frequent_flag`` (sessions above the 0.75 quantile); null comparisons are false.

    The two thresholds are exact quantiles over users, found without collecting the column; they
    read the stored user-grain table, so the base table is not recomputed.
    """
    unflagged = features_value_unflagged(base)
    revenue = exact_quantiles(unflagged, "total_revenue_usd", [HIGH_VALUE_QUANTILE])
    sessions = exact_quantiles(unflagged, "sessions_count", [FREQUENT_QUANTILE])
    revenue_cut = revenue[()][HIGH_VALUE_QUANTILE] if revenue else None
    sessions_cut = sessions[()][FREQUENT_QUANTILE] if sessions else None
    return unflagged.select(
        *[c for c in VALUE_COLUMNS if c not in ("high_value_flag", "frequent_flag")],
        _above("total_revenue_usd", revenue_cut).alias("high_value_flag"),
        _above("sessions_count", sessions_cut).alias("frequent_flag"),
        *value_optional_columns(base),
    )


ACTIVITY_COLUMNS = [
    "user_id", "age", "gender", "married", "has_children", "session_duration_min", "avg_clicks",
    "total_cancellation", "total_sessions", "avg_flight_discount", "total_flight_discount",
    "avg_hotel_discount", "total_hotel_discount", "total_flights_booked", "total_hotels_booked",
    "avg_flight_fare_usd", "total_flight_fare_usd", "n_unique_destinations",
]


def features_activity(base: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-user activity totals and averages; every null result becomes 0.

    ``age`` is whole days from birthdate to ``as_of`` integer-divided by 365; ``gender`` is 0 for
    'F', 1 for 'M' and 0 otherwise.
    """
    age_days = elapsed_days("birthdate", _ts(as_of))
    gender = F.when(F.col("gender") == "F", 0).when(F.col("gender") == "M", 1)
    extra, extra_names = _activity_optional_aggregates(base)
    df = base.groupBy("user_id").agg(*extra,
        F.max(F.floor(age_days / F.lit(365))).cast("bigint").alias("age"),
        F.max(gender).cast("int").alias("gender"),
        F.max(F.col("married").cast("int")).alias("married"),
        F.max(F.col("has_children").cast("int")).alias("has_children"),
        F.avg(minutes_between("session_start", "session_end")).alias("session_duration_min"),
        F.avg("page_clicks").alias("avg_clicks"),
        count_true("cancellation").alias("total_cancellation"),
        F.count(F.lit(1)).alias("total_sessions"),
        mean_flag("flight_discount").alias("avg_flight_discount"),
        count_true("flight_discount").alias("total_flight_discount"),
        mean_flag("hotel_discount").alias("avg_hotel_discount"),
        count_true("hotel_discount").alias("total_hotel_discount"),
        count_true("flight_booked").alias("total_flights_booked"),
        count_true("hotel_booked").alias("total_hotels_booked"),
        F.avg("base_fare_usd").alias("avg_flight_fare_usd"),
        F.sum("base_fare_usd").alias("total_flight_fare_usd"),
        F.count_distinct("destination").alias("n_unique_destinations"),
    )
    if "booking_date" in base.columns:
        df = df.withColumn("days_active", elapsed_days("first_booking", "last_booking"))
        extra_names = [n for n in extra_names if n not in ("first_booking", "last_booking")] + [
            "first_booking", "last_booking", "days_active"]
    out = []
    for c in ACTIVITY_COLUMNS + extra_names:
        dtype = df.schema[c].dataType
        if c == "user_id" or isinstance(dtype, T.TimestampNTZType):
            out.append(F.col(c))
        else:
            out.append(F.coalesce(F.col(c), F.lit(0).cast(dtype.simpleString())).alias(c))
    return df.select(*out)


def _activity_optional_aggregates(base: DataFrame) -> tuple[list[Column], list[str]]:
    """Activity aggregates for optional columns: session duration, hotel spend, a stored age,
    distinct countries and trip types, and booking dates (first, last, distinct months)."""
    aggs, names = [], []
    for source, stem in (("session_duration", "session_duration"), ("hotel_total_spend_usd", "hotel_spend_usd")):
        if source in base.columns:
            aggs += [F.avg(F.col(source).cast("double")).alias(f"avg_{stem}"),
                     F.sum(F.col(source).cast("double")).alias(f"total_{stem}")]
            names += [f"avg_{stem}", f"total_{stem}"]
    if "age" in base.columns:
        aggs.append(F.avg(F.col("age").cast("double")).alias("avg_age"))
        names.append("avg_age")
    for source, name in (("country", "n_unique_countries"), ("trip_type", "n_unique_trip_types")):
        if source in base.columns:
            aggs.append(F.count_distinct(source).alias(name))
            names.append(name)
    if "booking_date" in base.columns:
        aggs += [F.min("booking_date").alias("first_booking"), F.max("booking_date").alias("last_booking"),
                 F.count_distinct(F.trunc(F.to_date("booking_date"), "month")).alias("bookings_per_month")]
        names += ["bookings_per_month", "first_booking", "last_booking"]
    return aggs, names
