WITH
{{facts}},
causes AS (
    FROM (FROM facts WHERE in_scope AND flight_date IS NOT NULL AND late)
    UNPIVOT INCLUDE NULLS (
        reported FOR cause IN (carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay)
    )
)
SELECT airport,
       year_month,
       cause,
       count(*) FILTER (reported > 0) AS flights,
       coalesce(sum(reported) FILTER (reported > 0), 0) AS delay_minutes,
       100 * delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY airport, year_month), 0) AS share_pct
FROM causes
GROUP BY airport, year_month, cause
