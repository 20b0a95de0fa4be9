-- Every flight with the facts that reports ask about.
facts AS (
    SELECT *,
           try(make_date(year, month, day_of_month)) AS flight_date,
           nullif(concat_ws('-', year, if(month < 10, '0', '') || month), '') AS year_month,
           coalesce(origin IN ('JFK', 'LGA', 'EWR'), false) AS leaves,
           coalesce(dest IN ('JFK', 'LGA', 'EWR'), false) AS enters,
           leaves OR enters AS in_scope,
           if(leaves, origin, dest) AS airport,
           coalesce(arr_delay_new >= 15, false) AS late,
           coalesce(cancelled = 1, false) AS was_cancelled,
           coalesce(diverted = 1, false) AS was_diverted,
           CASE WHEN crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
                THEN crs_dep_time // 100 * 60 + crs_dep_time % 100 END AS dep_minute,
           CASE WHEN crs_arr_time BETWEEN 0 AND 2400 AND crs_arr_time % 100 < 60
                THEN crs_arr_time // 100 * 60 + crs_arr_time % 100 END AS arr_minute,
           flight_date + to_minutes(dep_minute) AS scheduled_at
    FROM flights
)
