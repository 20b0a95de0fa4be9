WITH
{{history}},
{{csv_records}},
files AS (FROM drop_files WHERE folder = 'train' AND file_name IN (SELECT file_name FROM history)),
records AS (FROM csv_records WHERE folder = 'train' AND source_file IN (SELECT file_name FROM history)),
{{checks}}
SELECT (SELECT count(*) FROM files)::INTEGER AS files_read,
       (SELECT 24 - count(*) FROM files)::INTEGER AS files_missing,
       total_rows,
       min_date,
       max_date,
       (SELECT count(*) FROM checks WHERE status = 'PASS')::INTEGER AS checks_passed,
       (SELECT count(*) FROM checks WHERE status = 'WARNING')::INTEGER AS checks_warned,
       (SELECT count(*) FROM checks WHERE status = 'FAIL')::INTEGER AS checks_failed
FROM figures
