WITH
{{csv_values}},
seen AS (
    SELECT file_id, name, text FROM csv_values JOIN csv_lines USING (line_id) WHERE line_text != header_line
),
inferred AS (
    SELECT folder,
           file_name,
           name AS column_name,
           count(text) AS filled_values,
           CASE WHEN filled_values = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+')) THEN 'integer'
                WHEN bool_and(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) THEN 'decimal'
                ELSE 'text' END AS inferred_type
    FROM (SELECT *, unnest(names) AS name FROM headers) LEFT JOIN seen USING (file_id, name)
    GROUP BY folder, file_name, name
)
SELECT *, count(DISTINCT nullif(inferred_type, 'empty')) OVER (PARTITION BY column_name) >= 2 AS drifts FROM inferred
