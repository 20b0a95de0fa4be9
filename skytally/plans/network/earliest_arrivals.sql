WITH RECURSIVE
{{facts}},
timed AS (
    SELECT flight_date, origin, dest, leaves, dep_minute,
           arr_minute + if(arr_minute < dep_minute - 180, 1440, 0) AS lands
    FROM facts
    WHERE COLUMNS(['flight_date', 'origin', 'dest', 'dep_minute', 'arr_minute']) IS NOT NULL AND NOT was_cancelled
),
-- No shortest journey takes a leg twice.
limits AS (SELECT flight_date, count(*) AS most_legs FROM timed GROUP BY ALL),
journeys(flight_date, airport, arrival_minute, legs) AS (
    SELECT flight_date, dest, lands, 1 FROM timed WHERE leaves
    UNION
    SELECT flight_date, dest, lands, legs + 1
    FROM journeys JOIN timed USING (flight_date) JOIN limits USING (flight_date)
    WHERE origin = airport AND dep_minute >= arrival_minute + 45 AND legs < most_legs
)
SELECT * FROM journeys
WHERE airport NOT IN ('JFK', 'LGA', 'EWR')
QUALIFY row_number() OVER (PARTITION BY flight_date, airport ORDER BY arrival_minute, legs) = 1
