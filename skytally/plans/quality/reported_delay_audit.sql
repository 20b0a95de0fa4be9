-- Reported delays against the difference of the actual and the scheduled clock time.
WITH {{facts}},
events(record_id, carrier, event, planned, clock, delay) AS (
    SELECT record_id, op_unique_carrier, 'departure', dep_minute, dep_time, dep_delay_new FROM facts
    UNION ALL
    SELECT record_id, op_unique_carrier, 'arrival', arr_minute, arr_time, arr_delay_new FROM facts
),
judged AS (
    SELECT *,
           (floor(clock / 100) * 60 + floor(clock) % 100 - planned + 1440) % 1440 AS shown,
           CASE WHEN delay < 0 THEN false
                WHEN delay = 0 THEN shown = 0 OR shown > 1260
                ELSE shown IN (floor(delay % 1440), ceil(delay % 1440) % 1440) END AS agrees
    FROM events
    WHERE planned IS NOT NULL AND delay IS NOT NULL AND clock BETWEEN 0 AND 2400 AND floor(clock) % 100 < 60
)
SELECT carrier,
       event,
       count(*) AS checked,
       count(*) FILTER (NOT agrees) AS mismatches,
       min(record_id) FILTER (NOT agrees) AS first_record_id
FROM judged
GROUP BY ALL
