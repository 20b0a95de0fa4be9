WITH
{{facts}},
airport_days AS (
    SELECT airport_code AS origin,
           observed_at::DATE AS flight_date,
           list_distinct(flatten(list(coalesce(conditions, [])))) AS entries
    FROM weather_readings
    GROUP BY ALL
),
exposed AS (
    SELECT *,
           unnest(CASE WHEN entries IS NULL THEN ['unknown']
                       WHEN len(entries) = 0 THEN ['none']
                       ELSE entries END) AS weather
    FROM facts LEFT JOIN airport_days USING (origin, flight_date)
    WHERE leaves AND flight_date IS NOT NULL
)
SELECT origin,
       weather,
       count(DISTINCT flight_date) AS dates,
       count(*) AS flights,
       100 * avg(late::INTEGER) AS delayed_pct,
       100 * avg(was_cancelled::INTEGER) AS cancelled_pct
FROM exposed
GROUP BY ALL
