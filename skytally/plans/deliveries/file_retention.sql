WITH
{{csv_lines}}
SELECT headers.folder,
       headers.file_name,
       count(line_id) AS rows_read,
       count(*) FILTER (
           fields[list_position(headers.names, 'ORIGIN')] IN ('JFK', 'LGA', 'EWR')
           OR fields[list_position(headers.names, 'DEST')] IN ('JFK', 'LGA', 'EWR')
       ) AS rows_kept,
       100 * rows_kept / nullif(rows_read, 0) AS kept_pct
FROM headers LEFT JOIN csv_lines USING (file_id)
WHERE headers.file_name LIKE '%.csv'
GROUP BY headers.folder, headers.file_name
