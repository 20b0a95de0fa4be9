WITH
{{history}},
{{csv_records}},
records AS (
    FROM csv_records
    WHERE source_file IN (SELECT file_name FROM history)
      AND folder = if(source_file IN (SELECT file_name FROM drop_files WHERE folder = 'resend'), 'resend', 'train')
),
{{lineage}}
SELECT * FROM lineage
