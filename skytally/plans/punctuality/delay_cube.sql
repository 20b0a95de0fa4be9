WITH
{{facts}},
cells AS (
    SELECT *,
           op_unique_carrier AS carrier,
           (dayofweek(flight_date) + 1)::INTEGER AS day_of_week,
           if(leaves, dep_minute, arr_minute) // 60 % 24 AS hour_of_day
    FROM facts
    WHERE in_scope
)
SELECT grouping(airport, carrier, day_of_week, hour_of_day)::INTEGER AS rolled_up,
       airport, carrier, day_of_week, hour_of_day,
       count(*) AS flights,
       count(*) FILTER (late) AS delayed,
       count(*) FILTER (was_cancelled) AS cancelled,
       100 * delayed / count(*) AS delayed_pct,
       avg(arr_delay_new) AS mean_delay
FROM cells
GROUP BY CUBE (airport, carrier, day_of_week, hour_of_day)
HAVING count(*) > 0
