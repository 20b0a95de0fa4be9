WITH
hours AS (
    FROM unnest(['JFK', 'LGA', 'EWR']) AS scope(airport_code),
         range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 HOUR) AS clock(hour_start)
),
stored AS (SELECT DISTINCT *, date_trunc('hour', observed_at) AS hour_start FROM weather_readings),
series AS (
    SELECT airport_code,
           hour_start,
           count(reading_id) AS readings,
           avg(temp_f) AS mean_temp_f,
           max(wind_kt) AS max_wind_kt,
           min(visibility_mi) AS min_visibility_mi,
           max(precip_in) AS max_precip_in,
           list_sort(list_distinct(flatten(list(conditions)))) AS conditions
    FROM hours LEFT JOIN stored USING (airport_code, hour_start)
    GROUP BY airport_code, hour_start
)
SELECT *,
       date_diff('hour', max(hour_start) FILTER (readings > 0) OVER (PARTITION BY airport_code ORDER BY hour_start),
                 hour_start)::INTEGER AS silent_hours
FROM series
