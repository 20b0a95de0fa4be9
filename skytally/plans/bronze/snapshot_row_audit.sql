WITH
{{csv_records}},
in_scope AS (FROM csv_records WHERE origin IN ('JFK', 'LGA', 'EWR') OR dest IN ('JFK', 'LGA', 'EWR')),
stored AS (SELECT * EXCLUDE (row_id) FROM bronze_snapshot),
{{reconciled}}
SELECT * FROM reconciled
