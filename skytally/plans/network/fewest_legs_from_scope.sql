WITH RECURSIVE
{{facts}},
routes AS (
    SELECT DISTINCT year_month, origin, dest FROM facts
    WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND NOT was_cancelled
),
-- No shortest path has more legs than there are airports.
walks(year_month, start_airport, airport, legs) AS (
    SELECT year_month, origin, dest, 1 FROM routes WHERE origin IN ('JFK', 'LGA', 'EWR')
    UNION
    SELECT year_month, start_airport, dest, legs + 1
    FROM walks JOIN routes USING (year_month)
    WHERE origin = airport AND legs < (SELECT count(DISTINCT origin) FROM routes)
)
SELECT year_month, start_airport, airport, min(legs) AS legs FROM walks WHERE airport != start_airport GROUP BY ALL
