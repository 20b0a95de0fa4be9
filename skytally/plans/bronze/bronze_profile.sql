WITH
{{holidays}},
{{facts}}
SELECT count(*) AS total_rows,
       min(flight_date) AS min_date,
       max(flight_date) AS max_date,
       count(DISTINCT coalesce(year_month, '')) AS unique_months,
       count(*) FILTER (leaves) AS from_scope,
       count(*) FILTER (enters) AS to_scope,
       count(*) AS scope_coverage,
       count(*) FILTER (NOT late) AS delay_0,
       count(*) FILTER (late) AS delay_1,
       count(*) FILTER (was_cancelled) AS cancelled,
       100 * avg(was_cancelled::INTEGER) AS cancelled_pct,
       count(holiday) AS holiday_flights,
       true AS schema_valid
FROM facts LEFT JOIN holidays ON holiday = flight_date
WHERE in_scope
