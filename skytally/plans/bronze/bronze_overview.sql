-- The ten busiest origins, both labels and the first ten holidays of the bronze rows.
WITH records AS (FROM flights),
{{bronze}},
placed(dimension, place, value, flights) AS (
    SELECT 'origin', row_number() OVER (ORDER BY count(*) DESC, ORIGIN NULLS LAST), ORIGIN, count(*)
    FROM bronze GROUP BY ORIGIN
    UNION ALL
    SELECT 'label', row_number() OVER (ORDER BY is_delayed_15), is_delayed_15::VARCHAR, count(*)
    FROM bronze GROUP BY is_delayed_15
    UNION ALL
    SELECT 'holiday', row_number() OVER (ORDER BY FlightDate), FlightDate::VARCHAR, count(*)
    FROM bronze WHERE IsPublicHoliday = 1 GROUP BY FlightDate
)
SELECT dimension, place::INTEGER AS place, value, flights FROM placed WHERE place <= 10
