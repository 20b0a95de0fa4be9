WITH
{{facts}},
monthly AS (
    SELECT year_month,
           year * 12 + month AS month_number,
           op_unique_carrier AS carrier,
           count(*) AS total,
           count(*) FILTER (arr_delay_new < 15 AND NOT was_cancelled AND NOT was_diverted) AS on_time,
           count(*) FILTER (was_cancelled) AS cancellations,
           count(*) FILTER (was_cancelled AND cancellation_code = 'B') AS weather_cancelled
    FROM facts
    WHERE in_scope AND flight_date IS NOT NULL AND op_unique_carrier IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT *,
           (SELECT 1 + count(*) FROM monthly AS other
            WHERE other.year_month = this.year_month AND other.on_time * this.total > this.on_time * other.total
           )::INTEGER AS place
    FROM monthly AS this
)
SELECT this.year_month, this.carrier, carrier_name, this.total AS flights, this.on_time,
       this.cancellations AS cancelled, this.weather_cancelled, 100 * this.on_time / this.total AS on_time_pct,
       this.place, earlier.place AS previous_place
FROM placed AS this
LEFT JOIN placed AS earlier ON earlier.carrier = this.carrier AND earlier.month_number = this.month_number - 1
LEFT JOIN carriers ON carrier_code = this.carrier
