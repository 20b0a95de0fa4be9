WITH
{{facts}},
disruptions AS (
    SELECT *,
           op_unique_carrier AS carrier,
           coalesce(scheduled_at - lag(scheduled_at) OVER timeline > INTERVAL 180 MINUTE, true) AS opens
    FROM facts
    WHERE leaves AND op_unique_carrier IS NOT NULL AND scheduled_at IS NOT NULL
      AND (dep_delay_new >= 15 OR was_cancelled)
    WINDOW timeline AS (PARTITION BY origin, op_unique_carrier ORDER BY scheduled_at)
),
spells AS (
    SELECT *, max(if(opens, scheduled_at, NULL)) OVER (PARTITION BY origin, carrier ORDER BY scheduled_at) AS first_at
    FROM disruptions
)
SELECT origin, carrier, first_at, max(scheduled_at) AS last_at, count(*) AS flights,
       count(*) FILTER (was_cancelled) AS cancelled
FROM spells
GROUP BY origin, carrier, first_at
