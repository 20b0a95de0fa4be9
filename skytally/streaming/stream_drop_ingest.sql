WITH
{{csv_records}},
records AS (
    FROM csv_records
    WHERE folder IN ('train', 'oot')
      AND regexp_full_match(source_file, 'T_ONTIME_REPORTING-(0[1-9]|1[0-2])_2[345]\.csv')
),
{{bronze}}
SELECT * EXCLUDE (folder) FROM bronze
