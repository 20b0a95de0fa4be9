WITH
{{facts}},
taxiing AS (
    SELECT record_id,
           origin,
           scheduled_at + to_minutes(floor(dep_delay_new)::BIGINT) AS starts,
           starts + to_minutes(floor(taxi_out)::BIGINT) AS ends
    FROM facts
    WHERE leaves AND scheduled_at IS NOT NULL AND dep_delay_new BETWEEN 0 AND 10080 AND taxi_out BETWEEN 1 AND 1440
),
queues AS (
    SELECT this.record_id, this.origin, this.starts, count(*) FILTER (other.origin = this.origin) AS queue
    FROM taxiing AS this JOIN taxiing AS other ON other.starts <= this.starts AND this.starts < other.ends
    GROUP BY ALL
)
SELECT origin,
       starts::DATE AS taxi_date,
       count(*) AS taxis,
       max(queue) AS peak_queue,
       first(starts ORDER BY queue DESC, starts) AS peak_at
FROM queues
GROUP BY ALL
