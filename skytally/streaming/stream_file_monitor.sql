WITH
{{facts}}
SELECT source_file,
       count(*) AS rows_read,
       count(*) FILTER (in_scope) AS rows_kept,
       count(*) FILTER (in_scope AND flight_date IS NULL) AS undated,
       count(*) FILTER (in_scope AND late) AS delayed,
       count(*) FILTER (in_scope AND was_cancelled) AS cancelled,
       min(flight_date) FILTER (in_scope) AS min_date,
       max(flight_date) FILTER (in_scope) AS max_date,
       if(rows_kept = 0 OR undated > 0, 'WARNING', 'PASS') AS status
FROM facts
GROUP BY source_file
