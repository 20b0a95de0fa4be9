SELECT year, month, day_of_month, op_unique_carrier, op_carrier_fl_num, origin,
       count(*) AS copies,
       count(DISTINCT row(*COLUMNS(* EXCLUDE (record_id, source_file)))) AS variants,
       count(DISTINCT source_file) AS source_files,
       min(record_id) AS first_record_id,
       max(record_id) AS last_record_id
FROM flights
WHERE COLUMNS(['year', 'month', 'day_of_month', 'op_unique_carrier', 'op_carrier_fl_num', 'origin']) IS NOT NULL
GROUP BY ALL
HAVING copies >= 2
