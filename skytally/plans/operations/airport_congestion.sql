WITH
{{facts}},
departures AS (FROM facts WHERE leaves AND scheduled_at IS NOT NULL),
pairs AS (
    SELECT this.record_id, this.origin, this.scheduled_at, other.dep_delay_new,
           other.record_id != this.record_id AND other.origin = this.origin AS competes,
           date_diff('minute', other.scheduled_at, this.scheduled_at) AS minutes_before
    FROM departures AS this
    JOIN departures AS other
      ON other.scheduled_at BETWEEN this.scheduled_at - INTERVAL 180 MINUTE AND this.scheduled_at + INTERVAL 30 MINUTE
)
SELECT record_id,
       origin,
       scheduled_at,
       count(*) FILTER (competes AND minutes_before <= 30) AS nearby,
       count(*) FILTER (competes AND minutes_before >= 60) AS earlier,
       count(*) FILTER (competes AND minutes_before >= 60 AND dep_delay_new >= 15) AS earlier_delayed
FROM pairs
GROUP BY ALL
