-- The legs that aircraft flew, each once.
{{facts}},
legs AS (
    SELECT * FROM facts
    WHERE flight_date IS NOT NULL AND tail_num IS NOT NULL AND crs_dep_time IS NOT NULL AND NOT was_cancelled
    QUALIFY record_id = max(record_id) OVER (PARTITION BY tail_num, flight_date, crs_dep_time)
)
