WITH
{{facts}},
{{holidays}},
latest AS (
    FROM facts
    WHERE in_scope AND flight_date IS NOT NULL
    QUALIFY op_unique_carrier IS NULL OR op_carrier_fl_num IS NULL OR origin IS NULL
            OR record_id = max(record_id) OVER (PARTITION BY flight_date, op_unique_carrier, op_carrier_fl_num, origin)
),
weather AS (
    SELECT record_id,
           count(*) AS readings,
           avg(temp_f) AS mean_temp_f,
           max(wind_kt) AS max_wind_kt,
           min(visibility_mi) AS min_visibility_mi,
           max(precip_in) AS max_precip_in
    FROM latest
    JOIN (SELECT DISTINCT * FROM weather_readings)
      ON airport_code = airport AND observed_at BETWEEN scheduled_at - INTERVAL 180 MINUTE AND scheduled_at
    GROUP BY record_id
)
SELECT record_id, op_unique_carrier, origin, dest, crs_dep_time, crs_arr_time, distance,
       flight_date AS FlightDate,
       year_month,
       (dayofweek(flight_date) + 1)::INTEGER AS "DayOfWeek",
       if(dayofweek(flight_date) IN (0, 6), 1, 0) AS IsWeekend,
       if(flight_date IN (SELECT holiday FROM holidays), 1, 0) AS IsPublicHoliday,
       late::INTEGER AS is_delayed_15,
       if(op_unique_carrier IS NULL, NULL, avg(late::INTEGER) OVER carrier) AS carrier_delay_share,
       if(origin IS NULL OR dest IS NULL, NULL, avg(late::INTEGER) OVER route) AS route_delay_share,
       if(tail_num IS NULL, NULL, avg(late::INTEGER) OVER aircraft) AS aircraft_delay_share,
       airport,
       coalesce(readings, 0) AS readings,
       mean_temp_f, max_wind_kt, min_visibility_mi, max_precip_in
FROM latest LEFT JOIN weather USING (record_id)
WINDOW
carrier AS (
    PARTITION BY op_unique_carrier
    ORDER BY flight_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
),
route AS (
    PARTITION BY origin, dest
    ORDER BY flight_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
),
aircraft AS (
    PARTITION BY tail_num
    ORDER BY flight_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
