WITH
{{history}},
{{facts}},
found AS (SELECT year_month, count(*) AS total FROM facts WHERE in_scope GROUP BY ALL)
SELECT year_month,
       coalesce(total, 0) AS flights,
       CASE WHEN file_name IS NULL THEN 'unexpected' WHEN total IS NULL THEN 'missing' ELSE 'present' END AS status
FROM history FULL JOIN found USING (year_month)
