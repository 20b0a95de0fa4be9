WITH
{{holidays}},
{{facts}}
SELECT flight_date,
       (row_number() OVER (ORDER BY flight_date))::INTEGER AS date_number,
       count(*) AS flights,
       count(*) FILTER (late) AS delayed,
       count(*) FILTER (was_cancelled) AS cancelled
FROM facts JOIN holidays ON holiday = flight_date
WHERE in_scope
GROUP BY flight_date
