WITH
{{facts}},
daily AS (
    SELECT origin, dest, flight_date, count(*) AS total, count(*) FILTER (late) AS delayed
    FROM facts
    WHERE in_scope AND flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    GROUP BY ALL
)
SELECT origin, dest, this.flight_date, this.total AS flights, this.delayed,
       (sum(past.total) FILTER (this.flight_date - past.flight_date < 7))::BIGINT AS flights_7d,
       100 * sum(past.delayed) FILTER (this.flight_date - past.flight_date < 7) / flights_7d AS delayed_pct_7d,
       sum(past.total)::BIGINT AS flights_28d,
       100 * sum(past.delayed) / flights_28d AS delayed_pct_28d
FROM daily AS this JOIN daily AS past USING (origin, dest)
WHERE this.flight_date - past.flight_date BETWEEN 0 AND 27
GROUP BY origin, dest, this.flight_date, this.total, this.delayed
