"""The per-user feature profiles and the persona rules stated in DuckDB SQL, used as test expectations.

Statements read ``base`` (see :func:`wayfarer.operators.reports_sql.with_base`). Quantile flags use
``quantile_cont`` (linear interpolation) over users.
"""

from __future__ import annotations

from wayfarer.operators.reports_sql import days, minutes

AS_OF = "TIMESTAMP '2023-08-01 00:00:00'"


def _behavior_sql(eps: str, with_rooms: bool) -> str:
    rooms = " * rooms" if with_rooms else ""
    return f"""
per_trip AS (
    SELECT user_id, trip_id, bool_or(flight_booked) AND bool_or(hotel_booked) AS both_booked
    FROM base WHERE trip_id IS NOT NULL GROUP BY 1, 2
),
multi AS (SELECT user_id, avg(CAST(both_booked AS DOUBLE)) AS multi_booking_rate FROM per_trip GROUP BY 1),
latest AS (SELECT max(check_out_time) AS t FROM base),
agg AS (
    SELECT user_id,
        count(DISTINCT trip_id) AS num_trips,
        count(*) FILTER (WHERE flight_booked) AS num_flights,
        count(*) FILTER (WHERE hotel_booked) AS num_hotels,
        avg(CAST(cancellation AS DOUBLE)) AS cancellation_rate,
        avg({days('check_in_time', 'check_out_time')}) AS avg_trip_duration_days,
        CAST(coalesce(sum(flight_discount_amount), 0) AS DOUBLE) AS total_flight_spend,
        CAST(sum(coalesce(hotel_price_per_room_night_usd, 0)
                 * coalesce({days('check_in_time', 'check_out_time')}, 0){rooms}) AS DOUBLE) AS total_hotel_spend,
        count(DISTINCT session_id) AS num_sessions,
        avg({minutes('session_start', 'session_end')}) AS avg_session_duration,
        avg(page_clicks) AS avg_clicks_per_session,
        CAST(sum(page_clicks) AS DOUBLE) AS clicks,
        avg({days('session_start', 'departure_time')}) AS avg_lead_time_days,
        stddev_samp({days('session_start', 'departure_time')}) AS lead_time_variability,
        max(check_out_time) AS last_checkout,
        avg({days('birthdate', AS_OF)}) / 365.25 AS age,
        max(CAST(married AS INTEGER)) AS married,
        max(CAST(has_children AS INTEGER)) AS has_children,
        avg(CAST(flight_discount AS DOUBLE)) AS flight_discount_usage_rate,
        avg(CAST(hotel_discount AS DOUBLE)) AS hotel_discount_usage_rate,
        avg(coalesce(flight_discount_amount, 0) + coalesce(hotel_discount_amount, 0)) AS avg_discount_amount
    FROM base GROUP BY user_id
),
behavior AS (
    SELECT a.user_id, num_trips, num_flights, num_hotels, cancellation_rate, avg_trip_duration_days,
        m.multi_booking_rate, total_flight_spend, total_hotel_spend,
        CASE WHEN num_trips <> 0 THEN (total_flight_spend + total_hotel_spend) / num_trips END AS avg_spend_per_trip,
        CASE WHEN total_flight_spend + total_hotel_spend + {eps} <> 0
             THEN total_hotel_spend / (total_flight_spend + total_hotel_spend + {eps}) END AS hotel_vs_flight_ratio,
        num_sessions, avg_session_duration, avg_clicks_per_session,
        clicks / (num_trips + {eps}) AS click_to_booking_ratio,
        avg_lead_time_days, lead_time_variability,
        CAST({days('last_checkout', 'l.t')} AS BIGINT) AS last_trip_recency_days,
        age, married, has_children, flight_discount_usage_rate, hotel_discount_usage_rate, avg_discount_amount
    FROM agg a LEFT JOIN multi m ON m.user_id = a.user_id CROSS JOIN latest l
)"""


FEATURES_BEHAVIOR_SQL = "WITH " + _behavior_sql("1e-6", False).strip() + "\nSELECT * FROM behavior"

FEATURES_SEGMENTATION_SQL = "WITH " + _behavior_sql("1e-9", True).strip() + """,
filled AS (
    SELECT user_id, num_trips, num_flights, num_hotels, coalesce(cancellation_rate, 0) AS cancellation_rate,
        coalesce(avg_trip_duration_days, 0) AS avg_trip_duration_days,
        coalesce(multi_booking_rate, 0) AS multi_booking_rate, total_flight_spend,
        coalesce(total_hotel_spend, 0) AS total_hotel_spend,
        num_sessions, coalesce(avg_session_duration, 0) AS avg_session_duration,
        coalesce(avg_clicks_per_session, 0) AS avg_clicks_per_session,
        coalesce(click_to_booking_ratio, 0) AS click_to_booking_ratio,
        coalesce(avg_lead_time_days, 0) AS avg_lead_time_days,
        coalesce(lead_time_variability, 0) AS lead_time_variability,
        coalesce(last_trip_recency_days, 9999) AS last_trip_recency_days,
        coalesce(age, 0) AS age, coalesce(married, 0) AS married, coalesce(has_children, 0) AS has_children,
        coalesce(flight_discount_usage_rate, 0) AS flight_discount_usage_rate,
        coalesce(hotel_discount_usage_rate, 0) AS hotel_discount_usage_rate,
        coalesce(avg_discount_amount, 0) AS avg_discount_amount
    FROM behavior
)
SELECT user_id, num_trips, num_flights, num_hotels, cancellation_rate, avg_trip_duration_days, multi_booking_rate,
    total_flight_spend, total_hotel_spend,
    coalesce(CASE WHEN num_trips <> 0 THEN (total_flight_spend + total_hotel_spend) / num_trips END, 0)
        AS avg_spend_per_trip,
    coalesce(total_hotel_spend / (total_flight_spend + total_hotel_spend + 1e-9), 0) AS hotel_vs_flight_ratio,
    num_sessions, avg_session_duration, avg_clicks_per_session, click_to_booking_ratio, avg_lead_time_days,
    lead_time_variability, last_trip_recency_days, age, married, has_children, flight_discount_usage_rate,
    hotel_discount_usage_rate, avg_discount_amount,
    total_flight_spend + total_hotel_spend AS total_spend,
    CAST(age < 25 AS INTEGER) AS age_bucket_under_25,
    CAST(age >= 25 AND age < 40 AS INTEGER) AS age_bucket_25_40,
    CAST(age >= 40 AND age < 60 AS INTEGER) AS age_bucket_40_60,
    CAST(age >= 60 AS INTEGER) AS age_bucket_60_plus,
    CAST(has_children AS BIGINT) * num_trips AS family_travel_intensity
FROM filled
"""

_VALUE_MEASURES = [
    "session_duration_min", "flight_discount_amount", "hotel_discount_amount", "flight_fare_usd",
    "hotel_price_per_room_night_usd", "hotel_total_spend_usd", "nights", "rooms", "base_fare_usd",
]
_FLAGS = ["flight_booked", "hotel_booked", "flight_discount", "hotel_discount", "cancellation"]

FEATURES_VALUE_SQL = f"""
WITH rows AS (
    SELECT *, {minutes('session_start', 'session_end')} AS session_duration_min,
        base_fare_usd AS flight_fare_usd,
        hotel_price_per_room_night_usd * coalesce(nights, 0) * coalesce(rooms, 0) AS hotel_total_spend_usd
    FROM base
),
dest_counts AS (
    SELECT user_id, destination, count(*) AS n FROM base WHERE destination IS NOT NULL GROUP BY 1, 2
),
top_dest AS (
    SELECT user_id, destination AS top_destination FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, destination ASC) AS r FROM dest_counts)
    WHERE r = 1
),
table_end AS (SELECT max(session_end) AS e FROM base),
agg AS (
    SELECT user_id, count(DISTINCT session_id) AS sessions_count,
        {", ".join(f"count(*) FILTER (WHERE {f}) AS {f}_sum" for f in _FLAGS)},
        {", ".join(f"avg(CAST({m} AS DOUBLE)) AS {m}_mean, CAST(coalesce(sum({m}), 0) AS DOUBLE) AS {m}_sum"
                   for m in _VALUE_MEASURES)},
        count(DISTINCT destination) AS unique_destinations_count,
        min(session_start) AS first_session, max(session_start) AS last_session,
        min(birthdate) AS birthdate
    FROM rows GROUP BY user_id
),
unflagged AS (
    SELECT a.*, t.top_destination,
        flight_booked_sum + hotel_booked_sum AS booking_count,
        (flight_booked_sum + hotel_booked_sum) / sessions_count AS booking_rate,
        (flight_discount_sum + hotel_discount_sum) / sessions_count AS discount_usage_rate,
        flight_fare_usd_sum + hotel_total_spend_usd_sum AS total_revenue_usd,
        CAST({days('last_session', 'e.e')} AS BIGINT) AS days_since_last_session,
        CAST({days('first_session', 'last_session')} AS BIGINT) AS active_span_days,
        CASE WHEN sessions_count > 1 THEN {days('first_session', 'last_session')} / (sessions_count - 1) END
            AS avg_days_between_sessions,
        CAST(trunc({days('birthdate', 'e.e')} / 365.25) AS INTEGER) AS age,
        CAST(coalesce(rooms_mean > 1 OR nights_mean > 4, false) AS INTEGER) AS family_flag
    FROM agg a LEFT JOIN top_dest t ON t.user_id = a.user_id CROSS JOIN table_end e
),
cuts AS (
    SELECT quantile_cont(total_revenue_usd, 0.9) AS rev_cut, quantile_cont(sessions_count, 0.75) AS ses_cut
    FROM unflagged
)
SELECT user_id, sessions_count, {", ".join(f"{f}_sum" for f in _FLAGS)},
    {", ".join(f"{m}_mean, {m}_sum" for m in _VALUE_MEASURES)},
    booking_count, booking_rate, discount_usage_rate, total_revenue_usd, unique_destinations_count,
    top_destination, first_session, last_session, days_since_last_session, active_span_days,
    avg_days_between_sessions, age,
    CASE WHEN age >= 0 AND age < 24 THEN '<25' WHEN age >= 24 AND age < 34 THEN '25-34'
         WHEN age >= 34 AND age < 44 THEN '35-44' WHEN age >= 44 AND age < 54 THEN '45-54'
         WHEN age >= 54 AND age < 64 THEN '55-64' WHEN age >= 64 AND age < 120 THEN '65+' END AS age_group,
    family_flag,
    CAST(coalesce(total_revenue_usd > rev_cut, false) AS INTEGER) AS high_value_flag,
    CAST(coalesce(sessions_count > ses_cut, false) AS INTEGER) AS frequent_flag
FROM unflagged CROSS JOIN cuts
"""

FEATURES_ACTIVITY_SQL = f"""
SELECT user_id,
    coalesce(CAST(max(floor({days('birthdate', AS_OF)} / 365)) AS BIGINT), 0) AS age,
    coalesce(max(CASE WHEN gender = 'F' THEN 0 WHEN gender = 'M' THEN 1 END), 0) AS gender,
    coalesce(max(CAST(married AS INTEGER)), 0) AS married,
    coalesce(max(CAST(has_children AS INTEGER)), 0) AS has_children,
    coalesce(avg({minutes('session_start', 'session_end')}), 0) AS session_duration_min,
    coalesce(avg(page_clicks), 0) AS avg_clicks,
    count(*) FILTER (WHERE cancellation) AS total_cancellation,
    count(*) AS total_sessions,
    coalesce(avg(CAST(flight_discount AS DOUBLE)), 0) AS avg_flight_discount,
    count(*) FILTER (WHERE flight_discount) AS total_flight_discount,
    coalesce(avg(CAST(hotel_discount AS DOUBLE)), 0) AS avg_hotel_discount,
    count(*) FILTER (WHERE hotel_discount) AS total_hotel_discount,
    count(*) FILTER (WHERE flight_booked) AS total_flights_booked,
    count(*) FILTER (WHERE hotel_booked) AS total_hotels_booked,
    coalesce(avg(base_fare_usd), 0) AS avg_flight_fare_usd,
    coalesce(sum(base_fare_usd), 0) AS total_flight_fare_usd,
    count(DISTINCT destination) AS n_unique_destinations
FROM base GROUP BY user_id
"""

PERSONA_INPUTS_SQL = """
SELECT user_id,
    CAST(coalesce(sum(base_fare_usd), 0)
         + coalesce(sum(hotel_price_per_room_night_usd * coalesce(nights, 0) * coalesce(rooms, 0)), 0) AS DOUBLE)
        AS revenue,
    count(DISTINCT session_id) AS sessions,
    avg(CAST(cancellation AS DOUBLE)) AS cancellation_rate,
    avg(nights) AS nights_mean, avg(rooms) AS rooms_mean, avg(checked_bags) AS bags_mean,
    count(*) FILTER (WHERE hotel_booked) AS hotel_sum,
    bool_or(has_children) AS kids,
    (count(*) FILTER (WHERE flight_discount) + count(*) FILTER (WHERE hotel_discount)) / count(DISTINCT session_id)
        AS disc
FROM base GROUP BY user_id
"""

PERSONA_ASSIGNMENT_SQL = f"""
WITH inputs AS ({PERSONA_INPUTS_SQL}),
q AS (
    SELECT quantile_cont(revenue, 0.9) AS rev, quantile_cont(sessions, 0.75) AS ses,
        quantile_cont(cancellation_rate, 0.75) AS can, quantile_cont(nights_mean, 0.75) AS nig,
        quantile_cont(hotel_sum, 0.5) AS hot, quantile_cont(bags_mean, 0.75) AS bag,
        quantile_cont(disc, 0.75) AS dis
    FROM inputs
),
labelled AS (
    SELECT user_id, CASE
        WHEN coalesce(revenue > rev AND sessions > ses, false) THEN 'Jetsetter'
        WHEN coalesce(cancellation_rate > can, false) THEN 'Flexer'
        WHEN coalesce(nights_mean > nig AND hotel_sum >= hot, false) THEN 'Lounger'
        WHEN coalesce(kids AND rooms_mean > 1, false) OR coalesce(bags_mean > bag, false) THEN 'Packmaster'
        WHEN coalesce(disc > dis, false) THEN 'Bargainer'
        ELSE 'Default' END AS persona
    FROM inputs, q
)
SELECT user_id, persona, CASE persona
    WHEN 'Jetsetter' THEN 'free hotel night with flight' WHEN 'Flexer' THEN 'no cancellation fees'
    WHEN 'Lounger' THEN 'free hotel meal' WHEN 'Packmaster' THEN 'free checked bag'
    WHEN 'Bargainer' THEN 'exclusive discounts' ELSE '10% discount' END AS perk
FROM labelled
"""

CLUSTER_SIZES_SQL = f"""
WITH p AS ({PERSONA_ASSIGNMENT_SQL})
SELECT persona, count(*) AS users FROM p GROUP BY persona
"""

_VALUE_NUMERIC = (
    ["sessions_count"] + [f"{f}_sum" for f in _FLAGS] + [f"{m}_{s}" for m in _VALUE_MEASURES for s in ("mean", "sum")]
    + ["booking_count", "booking_rate", "discount_usage_rate", "total_revenue_usd", "unique_destinations_count",
       "days_since_last_session", "active_span_days", "avg_days_between_sessions", "age", "family_flag",
       "high_value_flag", "frequent_flag"]
)

CLUSTER_NUMERIC_PROFILE_SQL = f"""
WITH fv AS ({FEATURES_VALUE_SQL}),
p AS ({PERSONA_ASSIGNMENT_SQL}),
j AS (SELECT p.persona, {", ".join(f"CAST(fv.{c} AS DOUBLE) AS {c}" for c in _VALUE_NUMERIC)}
      FROM fv JOIN p ON p.user_id = fv.user_id),
long AS (SELECT * FROM j UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(_VALUE_NUMERIC)})))
SELECT persona, feature, avg(value) AS mean FROM long GROUP BY persona, feature
"""

CLUSTER_CATEGORY_PROFILE_SQL = f"""
WITH fv AS ({FEATURES_VALUE_SQL}),
p AS ({PERSONA_ASSIGNMENT_SQL}),
j AS (SELECT p.persona, fv.top_destination, fv.age_group FROM fv JOIN p ON p.user_id = fv.user_id),
long AS (SELECT * FROM j UNPIVOT INCLUDE NULLS (value FOR feature IN (top_destination, age_group))),
counts AS (SELECT persona, feature, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY persona, feature ORDER BY n DESC, value ASC) AS r FROM counts),
keys AS (SELECT DISTINCT persona, feature FROM long)
SELECT k.persona, k.feature, r.value AS mode
FROM keys k LEFT JOIN ranked r ON r.persona = k.persona AND r.feature = k.feature AND r.r = 1
"""


def _describe_user_features_sql() -> str:
    from wayfarer.operators.reports_sql import _describe_categorical_sql, _describe_numeric_sql

    numeric = _describe_numeric_sql(_VALUE_NUMERIC, "fv")
    text = _describe_categorical_sql(["top_destination", "age_group"], "fv")
    stamps = "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, count({c}) AS count FROM fv"
                                  for c in ("first_session", "last_session"))
    return f"""
WITH fv AS ({FEATURES_VALUE_SQL})
SELECT column_name, count, mean, std, min, p25, p50, p75, max,
       CAST(NULL AS BIGINT) AS "distinct", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM ({numeric})
UNION ALL
SELECT column_name, count, NULL, NULL, NULL, NULL, NULL, NULL, NULL, "distinct", top, freq FROM ({text})
UNION ALL
SELECT column_name, count, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM ({stamps})
"""


DESCRIBE_USER_FEATURES_SQL = _describe_user_features_sql()
