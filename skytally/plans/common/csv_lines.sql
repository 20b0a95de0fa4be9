-- Headers and non-blank lines, split into unquoted fields.
headers AS (
    SELECT *,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(header_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS names
    FROM drop_files
),
csv_lines AS (
    SELECT *,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM drop_lines JOIN headers USING (file_id)
    WHERE trim(line_text, ' ') != ''
)
