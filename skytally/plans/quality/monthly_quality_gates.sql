WITH
{{history}},
{{facts}}
SELECT year_month,
       count(record_id) AS flights,
       (day(last_day(first_day)) - count(DISTINCT flight_date))::INTEGER AS missing_days,
       100 * count(*) FILTER (late) / nullif(count(record_id), 0) AS delayed_pct,
       100 * count(*) FILTER (was_cancelled) / nullif(count(record_id), 0) AS cancelled_pct,
       coalesce(delayed_pct BETWEEN 22 AND 25, false) AS delayed_ok,
       coalesce(cancelled_pct BETWEEN 1 AND 2, false) AS cancelled_ok,
       if(delayed_ok AND cancelled_ok AND missing_days = 0, 'PASS', 'WARNING') AS status
FROM history LEFT JOIN (FROM facts WHERE in_scope AND flight_date IS NOT NULL) USING (year_month)
GROUP BY year_month, first_day
