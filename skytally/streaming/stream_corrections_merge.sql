SELECT * EXCLUDE (change_kind)
FROM flight_corrections
WHERE COLUMNS(['year', 'month', 'day_of_month', 'op_unique_carrier', 'op_carrier_fl_num', 'origin']) IS NOT NULL
QUALIFY change_kind != 'delete' AND row_number() OVER (
    PARTITION BY year, month, day_of_month, op_unique_carrier, op_carrier_fl_num, origin
    ORDER BY issued_at DESC, correction_id DESC
) = 1
