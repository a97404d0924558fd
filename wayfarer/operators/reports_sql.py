"""The results of the reports and profiles stated in DuckDB SQL, used as test expectations.

Each statement reads a relation named ``base`` (the cohort base table) or the source tables and
states what the Spark operator returns, in a second engine. :func:`with_base` prefixes the base
table extract. The tests run these against the same Parquet files and compare results.
"""

from __future__ import annotations

from importlib import resources


def base_sql() -> str:
    return resources.files("wayfarer.operators").joinpath("cohort_base_table.sql").read_text()


def with_base(sql: str) -> str:
    """Prefix a statement over ``base`` with the base table extract as a common table expression."""
    body = sql.lstrip()
    if body[:4].upper() == "WITH":
        return f"WITH base AS (\n{base_sql()}\n),\n{body[4:].lstrip()}"
    return f"WITH base AS (\n{base_sql()}\n)\n{body}"


DAYS = "floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0)"
MINUTES = "((epoch_us({b}) - epoch_us({a})) / 60000000.0)"


def days(a: str, b: str) -> str:
    return DAYS.format(a=a, b=b)


def minutes(a: str, b: str) -> str:
    return MINUTES.format(a=a, b=b)


ACTIVE_USERS_SQL = """
SELECT user_id, count(*) AS recent_sessions
FROM sessions
WHERE session_start > TIMESTAMP '2023-01-04 00:00:00' AND session_id IS NOT NULL
GROUP BY user_id
HAVING count(*) > 7
"""

TRIPS_NOT_CANCELLED_SQL = "SELECT * FROM base WHERE trip_id IS NOT NULL AND NOT cancellation"
TRIPS_CANCELLED_SQL = "SELECT * FROM base WHERE trip_id IS NOT NULL AND cancellation"

DEMOGRAPHIC_GROUPS_SQL = """
SELECT 'married_with_children' AS group_name, session_id, user_id FROM base
WHERE coalesce(married AND has_children, false)
UNION ALL
SELECT 'single_no_children', session_id, user_id FROM base
WHERE coalesce(NOT married AND NOT has_children, false)
UNION ALL
SELECT 'under_30', session_id, user_id FROM base
WHERE coalesce(2023 - year(birthdate) < 30, false)
"""

BOOKING_GROUPS_SQL = """
SELECT CASE WHEN flight_booked AND hotel_booked THEN 'both_booked'
            WHEN flight_booked THEN 'flight_only' ELSE 'hotel_only' END AS group_name,
       session_id, user_id
FROM base WHERE flight_booked OR hotel_booked
"""

CONVERSION_RATE_SQL = """
SELECT count(*) AS sessions, count(*) FILTER (WHERE flight_booked OR hotel_booked) AS booked_sessions,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE flight_booked OR hotel_booked) / count(*) END
           AS conversion_rate
FROM base
"""

DISCOUNT_CONVERSION_SQL = """
WITH cells(discount_type, discounted) AS (
    VALUES ('flight_discount', true), ('flight_discount', false), ('hotel_discount', true), ('hotel_discount', false)
),
counted AS (
    SELECT c.discount_type, c.discounted,
        count(b.session_id) AS sessions,
        count(b.session_id) FILTER (WHERE b.flight_booked OR b.hotel_booked) AS booked_sessions
    FROM cells c LEFT JOIN base b
      ON (c.discount_type = 'flight_discount' AND b.flight_discount = c.discounted)
      OR (c.discount_type = 'hotel_discount' AND b.hotel_discount = c.discounted)
    GROUP BY c.discount_type, c.discounted
)
SELECT discount_type, discounted, sessions, booked_sessions,
       CASE WHEN sessions > 0 THEN booked_sessions / sessions END AS conversion_rate
FROM counted
"""

DISCOUNT_CONSISTENCY_SQL = """
SELECT 'flight' AS discount_type, count(*) FILTER (WHERE flight_discount) AS flagged,
       count(*) FILTER (WHERE flight_discount AND flight_discount_amount IS NULL) AS missing_amount FROM base
UNION ALL
SELECT 'hotel', count(*) FILTER (WHERE hotel_discount),
       count(*) FILTER (WHERE hotel_discount AND hotel_discount_amount IS NULL) FROM base
"""

DAILY_SESSIONS_SQL = "SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions FROM base GROUP BY 1"
MONTHLY_SESSIONS_SQL = (
    "SELECT CAST(date_trunc('month', session_start) AS DATE) AS month_start, count(*) AS sessions FROM base GROUP BY 1"
)
BOOKINGS_BY_WEEKDAY_SQL = """
SELECT dayname(session_start) AS weekday, count(*) AS booked_sessions
FROM base WHERE flight_booked OR hotel_booked GROUP BY 1
"""
BOOKINGS_BY_HOUR_SQL = """
SELECT CAST(hour(session_start) AS INTEGER) AS hour, count(*) AS booked_sessions
FROM base WHERE flight_booked OR hotel_booked GROUP BY 1
"""
BOOKINGS_BY_MONTH_SQL = """
SELECT CAST(month(session_start) AS INTEGER) AS month, monthname(session_start) AS month_name,
       count(*) AS booked_sessions
FROM base WHERE flight_booked OR hotel_booked GROUP BY 1, 2
"""
BOOKING_HEATMAP_SQL = """
WITH grid AS (
    SELECT CAST(d AS INTEGER) AS weekday_index, CAST(h AS INTEGER) AS hour
    FROM range(1, 8) t(d), range(0, 24) u(h)
),
counts AS (
    SELECT isodow(session_start) AS weekday_index, hour(session_start) AS hour, count(*) AS booked_sessions
    FROM base WHERE flight_booked OR hotel_booked GROUP BY 1, 2
)
SELECT ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][g.weekday_index] AS weekday,
       g.weekday_index, g.hour, c.booked_sessions
FROM grid g LEFT JOIN counts c ON c.weekday_index = g.weekday_index AND c.hour = g.hour
"""
UNBOOKED_ENGAGEMENT_SQL = f"""
SELECT session_id, page_clicks, {minutes('session_start', 'session_end')} AS session_minutes
FROM base WHERE NOT (flight_booked OR hotel_booked)
"""
FLIGHT_BOOKING_TREND_SQL = """
SELECT CAST(date_trunc('month', session_start) AS DATE) AS month_start, count(*) AS flight_bookings
FROM base WHERE flight_booked GROUP BY 1
"""
CLICK_DISTRIBUTION_SQL = """
SELECT flight_booked, count(*) AS n, min(page_clicks) AS min,
       quantile_cont(page_clicks, 0.25) AS p25, quantile_cont(page_clicks, 0.5) AS p50,
       quantile_cont(page_clicks, 0.75) AS p75, max(page_clicks) AS max,
       CASE WHEN count(*) >= 2 THEN stddev_samp(page_clicks) * pow(count(*), -0.2) END AS bandwidth
FROM base GROUP BY flight_booked
"""


def _bins_sql(value_sql: str, where: str, n: int) -> str:
    return f"""
WITH v AS (SELECT CAST({value_sql} AS DOUBLE) AS x FROM base WHERE {where}),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {n} AS w FROM v),
binned AS (
    SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((v.x - b.lo) / b.w) + 1, {n}) END AS bin
    FROM v, b
),
counts AS (SELECT bin, count(*) AS rows FROM binned GROUP BY bin)
SELECT CAST(r.bin AS INTEGER) AS bin, b.lo + (r.bin - 1) * b.w AS bin_start, b.lo + r.bin * b.w AS bin_end,
       coalesce(c.rows, 0) AS rows
FROM range(1, {n} + 1) r(bin) CROSS JOIN b LEFT JOIN counts c ON c.bin = r.bin
WHERE b.lo IS NOT NULL
"""


NIGHTS_HISTOGRAM_SQL = _bins_sql("nights", "nights IS NOT NULL", 20)
LEAD_TIME_HISTOGRAM_SQL = _bins_sql(days("session_start", "departure_time"),
                                    "session_start IS NOT NULL AND departure_time IS NOT NULL", 10)

AGE_HISTOGRAM_SQL = f"""
WITH v AS (
    SELECT floor({days('birthdate', "TIMESTAMP '2023-08-01 00:00:00'")} / 365) AS x, flight_booked
    FROM base WHERE birthdate IS NOT NULL
),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM v),
binned AS (
    SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((v.x - b.lo) / b.w) + 1, 20) END AS bin, v.flight_booked
    FROM v, b
)
SELECT CAST(bin AS INTEGER) AS bin, any_value(b.lo) + (bin - 1) * any_value(b.w) AS bin_start,
       any_value(b.lo) + bin * any_value(b.w) AS bin_end, flight_booked, count(*) AS sessions
FROM binned, b GROUP BY bin, flight_booked
"""

CHILDREN_BOOKING_SHARE_SQL = """
WITH c AS (
    SELECT has_children, flight_booked, count(*) AS n FROM base WHERE has_children IS NOT NULL GROUP BY 1, 2
)
SELECT has_children, flight_booked, n / sum(n) OVER (PARTITION BY has_children) AS share FROM c
"""


def _top_sql(metric_sql: str, key: str, where: str, metric_name: str, k: int = 10) -> str:
    return f"""
WITH c AS (SELECT {key} AS k, {metric_sql} AS m FROM base WHERE {where} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY m DESC, k ASC) AS INTEGER) AS rank, k AS {key}, m AS {metric_name}
FROM c ORDER BY m DESC, k ASC LIMIT {k}
"""


TOP_DESTINATIONS_SQL = _top_sql("count(*)", "destination", "destination IS NOT NULL", "sessions")
PRICIEST_DESTINATIONS_SQL = _top_sql("avg(base_fare_usd)", "destination",
                                     "destination IS NOT NULL AND base_fare_usd IS NOT NULL", "avg_fare")
TOP_ROUTES_SQL = """
WITH c AS (
    SELECT origin_airport || ' -> ' || destination_airport AS route, count(*) AS m
    FROM base WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY m DESC, route ASC) AS INTEGER) AS rank, route, m AS sessions
FROM c ORDER BY m DESC, route ASC LIMIT 10
"""

_MONTHS = "SELECT CAST(m AS INTEGER) AS month FROM range(1, 13) t(m)"
_MONTH_NAMES = ("['January','February','March','April','May','June','July','August','September',"
                "'October','November','December']")

DEPARTURES_BY_MONTH_SQL = f"""
WITH c AS (SELECT month(departure_time) AS month, count(*) AS departures
           FROM base WHERE departure_time IS NOT NULL GROUP BY 1)
SELECT m.month, {_MONTH_NAMES}[m.month] AS month_name, c.departures
FROM ({_MONTHS}) m LEFT JOIN c ON c.month = m.month
"""
NIGHTS_BY_MONTH_SQL = f"""
WITH c AS (SELECT month(departure_time) AS month, avg(nights) AS avg_nights
           FROM base WHERE departure_time IS NOT NULL GROUP BY 1)
SELECT m.month, {_MONTH_NAMES}[m.month] AS month_name, c.avg_nights
FROM ({_MONTHS}) m LEFT JOIN c ON c.month = m.month
"""

_TOP_DEPARTURE_DESTINATIONS = """
SELECT destination, CAST(row_number() OVER (ORDER BY n DESC, destination ASC) AS INTEGER) AS dest_rank
FROM (SELECT destination, count(*) AS n FROM base
      WHERE departure_time IS NOT NULL AND destination IS NOT NULL GROUP BY 1)
"""

TOP_ORIGINS_SQL = f"""
WITH top AS (SELECT * FROM ({_TOP_DEPARTURE_DESTINATIONS}) WHERE dest_rank <= 3),
c AS (
    SELECT t.dest_rank, b.destination, b.home_city, count(*) AS sessions
    FROM base b JOIN top t ON t.destination = b.destination
    WHERE b.departure_time IS NOT NULL AND b.home_city IS NOT NULL
    GROUP BY 1, 2, 3
),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY dest_rank ORDER BY sessions DESC, home_city ASC) AS INTEGER)
        AS origin_rank FROM c
)
SELECT dest_rank, destination, origin_rank, home_city, sessions FROM r WHERE origin_rank <= 5
"""

DESTINATION_SEASONALITY_SQL = f"""
WITH top AS (SELECT * FROM ({_TOP_DEPARTURE_DESTINATIONS}) WHERE dest_rank <= 5),
c AS (
    SELECT month(b.departure_time) AS month, b.destination, count(*) AS n
    FROM base b JOIN top t ON t.destination = b.destination
    WHERE b.departure_time IS NOT NULL GROUP BY 1, 2
),
active AS (SELECT DISTINCT month FROM c)
SELECT m.month, t.destination,
       CASE WHEN a.month IS NOT NULL THEN coalesce(c.n, 0) END AS departures
FROM ({_MONTHS}) m CROSS JOIN top t
LEFT JOIN c ON c.month = m.month AND c.destination = t.destination
LEFT JOIN active a ON a.month = m.month
"""

DUPLICATE_ROWS_SQL = """
SELECT 'sessions' AS table_name, (SELECT count(*) FROM sessions) AS rows,
       (SELECT count(*) FROM sessions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sessions)) AS duplicate_rows
UNION ALL
SELECT 'users', (SELECT count(*) FROM users),
       (SELECT count(*) FROM users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM users))
UNION ALL
SELECT 'flights', (SELECT count(*) FROM flights),
       (SELECT count(*) FROM flights) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flights))
UNION ALL
SELECT 'hotels', (SELECT count(*) FROM hotels),
       (SELECT count(*) FROM hotels) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hotels))
"""

BASE_NUMERIC_COLUMNS = [
    "user_id", "page_clicks", "flight_discount_amount", "hotel_discount_amount", "home_airport_lat",
    "home_airport_lon", "seats", "checked_bags", "destination_airport_lat", "destination_airport_lon",
    "base_fare_usd", "nights", "rooms", "hotel_price_per_room_night_usd",
]
BASE_STRING_COLUMNS = [
    "session_id", "trip_id", "gender", "home_country", "home_city", "home_airport", "origin_airport",
    "destination", "destination_airport", "trip_airline", "hotel_name",
]


def _describe_numeric_sql(columns: list[str], relation: str = "base") -> str:
    parts = [
        f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM {relation}"""
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


def _describe_categorical_sql(columns: list[str], relation: str = "base") -> str:
    parts = []
    for c in columns:
        parts.append(f"""SELECT '{c}' AS column_name,
       (SELECT count({c}) FROM {relation}) AS count,
       (SELECT count(DISTINCT {c}) FROM {relation}) AS distinct,
       (SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM {relation} WHERE {c} IS NOT NULL GROUP BY 1)
        ORDER BY n DESC, v ASC LIMIT 1) AS top,
       (SELECT n FROM (SELECT {c} AS v, count(*) AS n FROM {relation} WHERE {c} IS NOT NULL GROUP BY 1)
        ORDER BY n DESC, v ASC LIMIT 1) AS freq""")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_numeric_sql(BASE_NUMERIC_COLUMNS)
DESCRIBE_CATEGORICAL_SQL = _describe_categorical_sql(BASE_STRING_COLUMNS)

_BASE_ALL_COLUMNS = [
    "session_id", "user_id", "trip_id", "session_start", "session_end", "page_clicks", "flight_discount",
    "hotel_discount", "flight_discount_amount", "hotel_discount_amount", "flight_booked", "hotel_booked",
    "cancellation", "birthdate", "gender", "married", "has_children", "home_country", "home_city",
    "home_airport", "home_airport_lat", "home_airport_lon", "sign_up_date", "origin_airport", "destination",
    "destination_airport", "seats", "return_flight_booked", "departure_time", "return_time", "checked_bags",
    "trip_airline", "destination_airport_lat", "destination_airport_lon", "base_fare_usd", "hotel_name",
    "nights", "rooms", "check_in_time", "check_out_time", "hotel_price_per_room_night_usd",
]

MISSING_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM base "
    f"HAVING count(*) FILTER (WHERE {c} IS NULL) > 0"
    for c in _BASE_ALL_COLUMNS
)

PARSE_SESSION_END_SQL = """
WITH d AS (SELECT DISTINCT session_id, session_end AS session_end_text FROM sessions),
t AS (SELECT *, regexp_replace(session_end_text, '^\\s+|\\s+$', '', 'g') AS t FROM d)
SELECT session_id, session_end_text,
    CAST(CASE
        WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}\\.\\d{1,6}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S.%f')
        WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%S')
        WHEN regexp_full_match(t, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}:\\d{2}') THEN try_strptime(t, '%m/%d/%Y %H:%M:%S')
    END AS TIMESTAMP) AS session_end
FROM t
"""


def parse_end_sql(text: str) -> str:
    """DuckDB expression parsing session end text as the Spark parser does."""
    t = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return f"""CAST(CASE
        WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{1,6}}') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S.%f')
        WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%S')
        WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({t}, '%m/%d/%Y %H:%M:%S')
    END AS TIMESTAMP)"""


VALIDATE_SESSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM sessions),
c AS (SELECT session_id, count(*) AS copies FROM sessions GROUP BY 1),
known AS (SELECT DISTINCT user_id FROM users),
p AS (
    SELECT d.*, {parse_end_sql('d.session_end')} AS e, c.copies, k.user_id IS NULL AS unknown
    FROM d JOIN c ON c.session_id = d.session_id LEFT JOIN known k ON k.user_id = d.user_id
)
SELECT session_id, 'repeated' AS problem FROM p WHERE copies > 1
UNION ALL SELECT session_id, 'bad_end' FROM p WHERE e IS NULL
UNION ALL SELECT session_id, 'end_before_start' FROM p WHERE e < session_start
UNION ALL SELECT session_id, 'unknown_user' FROM p WHERE unknown
UNION ALL SELECT session_id, 'discount_no_amount' FROM p
    WHERE (flight_discount AND flight_discount_amount IS NULL) OR (hotel_discount AND hotel_discount_amount IS NULL)
"""

APPROX_TOP_DESTINATIONS_SQL = """
WITH c AS (SELECT destination, count(*) AS flights FROM flights WHERE destination IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, destination) AS INTEGER) AS rank, destination, flights
FROM c ORDER BY flights DESC, destination LIMIT 20
"""

STREAMING_DAILY_SESSIONS_SQL = """
SELECT CAST(session_start AS DATE) AS day, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (WHERE flight_booked OR hotel_booked) AS booked_sessions
FROM sessions GROUP BY 1
"""

STREAMING_HOURLY_CONVERSION_SQL = """
SELECT date_trunc('hour', session_start) AS window_start, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (WHERE flight_booked OR hotel_booked) AS booked_sessions,
       count(DISTINCT session_id) FILTER (WHERE flight_booked OR hotel_booked) / count(DISTINCT session_id)
           AS conversion_rate
FROM sessions GROUP BY 1
"""

STREAMING_SESSION_DEDUP_SQL = f"""
SELECT session_id, user_id, trip_id, session_start, {parse_end_sql('session_end')} AS session_end, page_clicks,
       flight_discount, hotel_discount, flight_discount_amount, hotel_discount_amount, flight_booked,
       hotel_booked, cancellation
FROM (SELECT DISTINCT * FROM sessions)
"""
