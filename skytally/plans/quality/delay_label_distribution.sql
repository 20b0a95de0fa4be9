WITH
{{facts}}
SELECT late::INTEGER AS is_delayed_15,
       count(*) AS flights,
       100 * count(*) / (SELECT count(*) FROM facts WHERE in_scope) AS pct,
       count(*) FILTER (arr_delay_new IS NULL) AS null_delay,
       count(*) FILTER (was_cancelled) AS cancelled,
       count(*) FILTER (was_diverted) AS diverted
FROM facts
WHERE in_scope
GROUP BY late
