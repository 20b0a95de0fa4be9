-- Every non-blank line as a typed record.
{{csv_values}},
csv_records AS (
    SELECT * EXCLUDE (line_id) FROM ({{typed_lines}})
)
