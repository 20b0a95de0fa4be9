-- Every non-empty field under a header name, as text and as each kind of number that it is.
{{csv_lines}},
csv_values AS (
    SELECT *,
           if(regexp_full_match(text, '[+-]?[0-9]+'), try_cast(text AS INTEGER), NULL) AS as_int,
           if(regexp_full_match(text, '[+-]?[0-9]+'), try_cast(text AS BIGINT), NULL) AS as_bigint,
           if(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND isfinite(try_cast(text AS DOUBLE)),
              try_cast(text AS DOUBLE), NULL) AS as_double
    FROM (
        SELECT line_id, unnest(names) AS name, unnest(fields) AS text, generate_subscripts(names, 1) AS place
        FROM csv_lines
    )
    WHERE name IS NOT NULL AND text != ''
)
