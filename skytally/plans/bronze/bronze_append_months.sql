WITH
{{history}},
{{csv_records}},
records AS (
    FROM csv_records
    WHERE folder = 'train' AND source_file IN (SELECT file_name FROM history)
       OR folder = 'oot' AND regexp_full_match(source_file, 'T_ONTIME_REPORTING-(0[1-9]|1[0-2])_25\.csv')
),
{{lineage}}
SELECT * FROM lineage
