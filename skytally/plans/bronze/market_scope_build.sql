WITH
{{facts}},
members AS (
    SELECT airport_id, arg_max(city_market_id, (valid_from, airport_seq_id)) AS city_market_id
    FROM airports
    GROUP BY ALL
),
scopes AS (SELECT city_market_id, list(airport_id) AS ids FROM members GROUP BY ALL HAVING count(*) >= 2)
SELECT city_market_id,
       record_id,
       CASE WHEN list_contains(ids, origin_airport_id) AND list_contains(ids, dest_airport_id) THEN 'within'
            WHEN list_contains(ids, origin_airport_id) THEN 'out'
            ELSE 'in' END AS direction,
       flight_date AS FlightDate,
       if(direction = 'in', crs_arr_time, crs_dep_time) AS sort_time,
       late::INTEGER AS is_delayed_15
FROM facts JOIN scopes ON list_contains(ids, origin_airport_id) OR list_contains(ids, dest_airport_id)
