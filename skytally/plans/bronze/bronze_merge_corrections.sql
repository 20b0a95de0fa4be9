WITH
winners AS (
    FROM (SELECT DISTINCT * FROM flight_corrections)
    WHERE COLUMNS(['year', 'month', 'day_of_month', 'op_unique_carrier', 'op_carrier_fl_num', 'origin']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY year, month, day_of_month, op_unique_carrier, op_carrier_fl_num, origin
        ORDER BY issued_at DESC, correction_id DESC
    ) = 1
),
records AS (
    SELECT record_id, NULL::BIGINT AS correction_id, * EXCLUDE (record_id, source_file)
    FROM flights ANTI JOIN winners USING (year, month, day_of_month, op_unique_carrier, op_carrier_fl_num, origin)
    UNION ALL
    SELECT NULL, * EXCLUDE (issued_at, change_kind) FROM winners WHERE change_kind != 'delete'
),
{{bronze}}
SELECT * FROM bronze
