WITH cells AS (
    FROM (SELECT source_file, COLUMNS(* EXCLUDE (record_id, source_file))::VARCHAR FROM flights)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
),
kinds AS (
    SELECT *,
           column_name IN ('op_unique_carrier', 'tail_num', 'origin', 'origin_city_name', 'dest', 'dest_city_name',
                           'cancellation_code') AS is_text
    FROM cells
)
SELECT source_file,
       column_name,
       count(*) AS total_rows,
       count(*) - count(text) AS null_rows,
       count(DISTINCT if(NOT is_text AND text = '-0.0', '0.0', text)) AS distinct_values,
       min(try_cast(text AS DOUBLE)) FILTER (NOT is_text) AS min_value,
       max(try_cast(text AS DOUBLE)) FILTER (NOT is_text) AS max_value,
       (max(length(text)) FILTER (is_text))::INTEGER AS max_length
FROM kinds
GROUP BY source_file, column_name
