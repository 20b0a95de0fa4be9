WITH
{{csv_records}},
{{history}},
in_scope AS (FROM csv_records WHERE origin IN ('JFK', 'LGA', 'EWR') OR dest IN ('JFK', 'LGA', 'EWR')),
stored AS (
    SELECT * EXCLUDE (folder) FROM in_scope WHERE folder = 'train' AND source_file IN (SELECT file_name FROM history)
),
{{reconciled}}
SELECT * EXCLUDE (rows_lost, rows_surplus) FROM reconciled
