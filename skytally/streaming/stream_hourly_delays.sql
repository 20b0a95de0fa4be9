WITH
{{facts}}
SELECT origin,
       date_trunc('hour', scheduled_at) AS hour_start,
       count(*) AS departures,
       count(*) FILTER (dep_delay_new >= 15) AS delayed,
       count(*) FILTER (was_cancelled) AS cancelled,
       avg(dep_delay_new) AS mean_delay
FROM facts
WHERE leaves AND scheduled_at IS NOT NULL
GROUP BY ALL
