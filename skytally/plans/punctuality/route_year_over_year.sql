WITH
{{facts}}
SELECT origin,
       dest,
       month,
       count(*) FILTER (year = 2023) AS flights_2023,
       count(*) FILTER (year = 2024) AS flights_2024,
       100 * avg(late::INTEGER) FILTER (year = 2023) AS delayed_pct_2023,
       100 * avg(late::INTEGER) FILTER (year = 2024) AS delayed_pct_2024,
       CASE WHEN flights_2023 = 0 THEN 'opened' WHEN flights_2024 = 0 THEN 'dropped' ELSE 'continued' END AS status
FROM facts
WHERE in_scope AND flight_date IS NOT NULL AND year IN (2023, 2024) AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest, month
