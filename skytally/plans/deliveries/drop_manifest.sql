WITH
{{history}},
delivered AS (
    SELECT file_name, count(*) FILTER (trim(line_text, ' ') != '') AS data_lines
    FROM drop_files LEFT JOIN drop_lines USING (file_id)
    WHERE folder = 'train'
    GROUP BY ALL
)
SELECT file_name,
       year_month,
       CASE WHEN year_month IS NULL THEN 'unexpected'
            WHEN data_lines IS NULL THEN 'missing'
            ELSE 'present' END AS status,
       data_lines
FROM history FULL JOIN delivered USING (file_name)
