-- Base table: one row per distinct recent session of an active user, with the user's profile and
-- one flight and one hotel row of the trip (latest departure, then latest check-in, nulls first).
WITH recent AS (
    SELECT * FROM sessions WHERE session_start > TIMESTAMP '2023-01-04 00:00:00'
),
cohort AS (
    SELECT user_id FROM recent GROUP BY user_id HAVING count(session_id) > 7
),
joined AS (
    SELECT
        s.session_id, s.user_id, s.trip_id, s.session_start, s.session_end AS session_end_text,
        s.page_clicks, s.flight_discount, s.hotel_discount, s.flight_discount_amount,
        s.hotel_discount_amount, s.flight_booked, s.hotel_booked, s.cancellation,
        u.birthdate, u.gender, u.married, u.has_children, u.home_country, u.home_city,
        u.home_airport, u.home_airport_lat, u.home_airport_lon, u.sign_up_date,
        f.origin_airport, f.destination, f.destination_airport, f.seats, f.return_flight_booked,
        f.departure_time, f.return_time, f.checked_bags, f.trip_airline,
        f.destination_airport_lat, f.destination_airport_lon, f.base_fare_usd,
        h.hotel_name, h.nights, h.rooms, h.check_in_time, h.check_out_time,
        h.hotel_per_room_usd AS hotel_price_per_room_night_usd,
        row_number() OVER (
            PARTITION BY s.session_id
            ORDER BY f.departure_time DESC NULLS FIRST, h.check_in_time DESC NULLS FIRST,
                f.origin_airport ASC NULLS LAST, f.destination ASC NULLS LAST,
                f.destination_airport ASC NULLS LAST, f.seats ASC NULLS LAST,
                f.return_flight_booked ASC NULLS LAST, f.return_time ASC NULLS LAST,
                f.checked_bags ASC NULLS LAST, f.trip_airline ASC NULLS LAST,
                f.destination_airport_lat ASC NULLS LAST, f.destination_airport_lon ASC NULLS LAST,
                f.base_fare_usd ASC NULLS LAST,
                h.hotel_name ASC NULLS LAST, h.nights ASC NULLS LAST, h.rooms ASC NULLS LAST,
                h.check_out_time ASC NULLS LAST, h.hotel_per_room_usd ASC NULLS LAST
        ) AS rn
    FROM recent s
    LEFT JOIN users u ON u.user_id = s.user_id
    LEFT JOIN flights f ON f.trip_id = s.trip_id
    LEFT JOIN hotels h ON h.trip_id = s.trip_id
    WHERE s.user_id IN (SELECT user_id FROM cohort)
),
trimmed AS (
    SELECT *, regexp_replace(session_end_text, '^\s+|\s+$', '', 'g') AS t FROM joined WHERE rn = 1
)
SELECT
    session_id, user_id, trip_id, session_start,
    CAST(CASE
        WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S.%f')
        WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%S')
        WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(t, '%m/%d/%Y %H:%M:%S')
    END AS TIMESTAMP) AS session_end,
    page_clicks, flight_discount, hotel_discount, flight_discount_amount, hotel_discount_amount,
    flight_booked, hotel_booked, cancellation,
    birthdate, gender, married, has_children, home_country, home_city, home_airport,
    home_airport_lat, home_airport_lon, sign_up_date,
    origin_airport, destination, destination_airport, seats, return_flight_booked,
    departure_time, return_time, checked_bags, trip_airline,
    destination_airport_lat, destination_airport_lon, base_fare_usd,
    hotel_name, nights, rooms, check_in_time, check_out_time, hotel_price_per_room_night_usd
FROM trimmed
