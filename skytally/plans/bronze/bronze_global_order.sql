WITH
records AS (FROM flights),
{{bronze}}
SELECT record_id, FlightDate, sort_time,
       row_number() OVER (ORDER BY FlightDate NULLS FIRST, sort_time NULLS FIRST, record_id) AS row_position
FROM bronze
