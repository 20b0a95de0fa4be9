WITH
{{facts}},
uncovered AS (
    SELECT code, unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM unnest(['JFK', 'LGA', 'EWR']) AS codes(code)
    EXCEPT SELECT origin, flight_date FROM facts
    EXCEPT SELECT dest, flight_date FROM facts
),
runs AS (SELECT *, day - (row_number() OVER (PARTITION BY code ORDER BY day))::INTEGER AS run FROM uncovered)
SELECT code AS airport, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS gap_days
FROM runs
GROUP BY code, run
