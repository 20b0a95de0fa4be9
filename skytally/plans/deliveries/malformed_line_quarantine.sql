WITH
{{csv_values}},
bad_numbers AS (
    SELECT line_id, arg_min(name, place) AS leftmost
    FROM csv_values
    WHERE as_int IS NULL
          AND name IN ('YEAR', 'MONTH', 'DAY_OF_MONTH', 'OP_CARRIER_FL_NUM', 'CRS_DEP_TIME', 'CRS_ARR_TIME')
       OR as_bigint IS NULL AND name IN ('ORIGIN_AIRPORT_ID', 'DEST_AIRPORT_ID')
       OR as_double IS NULL AND name IN (
              'DEP_TIME', 'DEP_DELAY_NEW', 'TAXI_OUT', 'TAXI_IN', 'ARR_TIME', 'ARR_DELAY_NEW', 'CANCELLED', 'DIVERTED',
              'CRS_ELAPSED_TIME', 'ACTUAL_ELAPSED_TIME', 'DISTANCE',
              'CARRIER_DELAY', 'WEATHER_DELAY', 'NAS_DELAY', 'SECURITY_DELAY', 'LATE_AIRCRAFT_DELAY'
          )
    GROUP BY ALL
)
SELECT line_id,
       folder,
       file_name,
       CASE WHEN line_text = header_line THEN 'repeated_header'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN leftmost IS NOT NULL THEN 'bad_number' END AS reason,
       if(reason = 'bad_number', leftmost, NULL) AS column_name,
       line_text
FROM csv_lines LEFT JOIN bad_numbers USING (line_id)
WHERE reason IS NOT NULL
