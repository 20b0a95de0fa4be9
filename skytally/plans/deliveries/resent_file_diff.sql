WITH
{{csv_records}},
earlier AS (SELECT * EXCLUDE (folder) FROM csv_records WHERE folder = 'train'),
later AS (SELECT * EXCLUDE (folder) FROM csv_records WHERE folder = 'resend')
SELECT file_name,
       file_name IN (SELECT file_name FROM drop_files WHERE folder = 'train') AS had_original,
       (SELECT count(*) FROM (FROM later INTERSECT ALL FROM earlier) WHERE source_file = file_name) AS unchanged,
       (SELECT count(*) FROM (FROM later EXCEPT ALL FROM earlier) WHERE source_file = file_name) AS added,
       (SELECT count(*) FROM (FROM earlier EXCEPT ALL FROM later) WHERE source_file = file_name) AS removed
FROM drop_files
WHERE folder = 'resend'
