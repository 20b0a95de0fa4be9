WITH
{{facts}}
SELECT (row_number() OVER (ORDER BY count(*) DESC, origin NULLS LAST))::INTEGER AS place, origin, count(*) AS flights
FROM facts
WHERE in_scope
GROUP BY origin
QUALIFY place <= 10
