WITH
{{csv_lines}},
standards AS (
    SELECT *,
           ['YEAR', 'MONTH', 'DAY_OF_MONTH', 'OP_UNIQUE_CARRIER', 'TAIL_NUM', 'OP_CARRIER_FL_NUM',
            'ORIGIN_AIRPORT_ID', 'ORIGIN', 'ORIGIN_CITY_NAME', 'DEST_AIRPORT_ID', 'DEST', 'DEST_CITY_NAME',
            'CRS_DEP_TIME', 'DEP_TIME', 'DEP_DELAY_NEW', 'TAXI_OUT', 'TAXI_IN', 'CRS_ARR_TIME', 'ARR_TIME',
            'ARR_DELAY_NEW', 'CANCELLED', 'CANCELLATION_CODE', 'DIVERTED', 'CRS_ELAPSED_TIME', 'ACTUAL_ELAPSED_TIME',
            'DISTANCE', 'CARRIER_DELAY', 'WEATHER_DELAY', 'NAS_DELAY', 'SECURITY_DELAY',
            'LATE_AIRCRAFT_DELAY'] AS standard,
           ['YEAR', 'MONTH', 'DAY_OF_MONTH', 'ORIGIN', 'DEST', 'ARR_DELAY_NEW', 'CRS_DEP_TIME',
            'CRS_ARR_TIME'] AS required
    FROM headers
),
differences AS (
    SELECT *,
           [name FOR name IN required IF name NOT IN names] AS lacks_required,
           [name FOR name IN standard IF name NOT IN names AND name NOT IN required] AS lacks_other,
           [name FOR name IN names IF name NOT IN standard] AS extra,
           [name FOR name IN names IF name IN standard] != [name FOR name IN standard IF name IN names] AS reordered
    FROM standards
)
SELECT folder,
       file_name,
       len(names)::INTEGER AS column_count,
       coalesce(array_to_string(list_sort(lacks_required), ','), '') AS missing_required,
       coalesce(array_to_string(list_sort(lacks_other), ','), '') AS missing_other,
       coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns,
       reordered,
       CASE WHEN len(lacks_required) > 0 THEN 'FAIL'
            WHEN len(lacks_other) > 0 OR len(extra) > 0 OR reordered THEN 'WARNING'
            ELSE 'PASS' END AS status
FROM differences
