WITH
{{csv_lines}},
files AS (FROM headers WHERE folder = 'train' AND file_name LIKE '%.csv'),
first_file AS (FROM files ORDER BY file_name LIMIT 1),
findings AS (
    SELECT first_file.file_name AS sample_file,
           count(line_id) AS sample_rows,
           len(first_file.names)::INTEGER AS sample_columns,
           coalesce(array_to_string([
               name
               FOR name IN ['YEAR', 'MONTH', 'DAY_OF_MONTH', 'ORIGIN', 'DEST',
                            'ARR_DELAY_NEW', 'CRS_DEP_TIME', 'CRS_ARR_TIME']
               IF NOT list_contains(first_file.names, name)
           ], ','), '') AS missing_columns,
           count(*) FILTER (
               fields[list_position(first_file.names, 'ORIGIN')] IN ('JFK', 'LGA', 'EWR')
               OR fields[list_position(first_file.names, 'DEST')] IN ('JFK', 'LGA', 'EWR')
           ) AS scope_rows
    FROM first_file LEFT JOIN csv_lines USING (file_id)
    GROUP BY first_file.file_name, first_file.names
),
listing AS (
    SELECT count(*)::INTEGER AS csv_files,
           CASE WHEN csv_files = 0 THEN 'FAIL' WHEN csv_files < 24 THEN 'PARTIAL' ELSE 'PASS' END AS files_status,
           array_to_string(list(file_name ORDER BY file_name)[:5], ',') AS first_files
    FROM files
)
SELECT *,
       100 * scope_rows / nullif(sample_rows, 0) AS scope_pct,
       CASE WHEN missing_columns IS DISTINCT FROM '' THEN 'FAIL'
            WHEN scope_rows = 0 THEN 'WARNING'
            ELSE 'PASS' END AS sample_status
FROM listing LEFT JOIN findings ON true
