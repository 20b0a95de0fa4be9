WITH
{{facts}}
SELECT DISTINCT record_id,
       correction_id,
       late::INTEGER AS old_label,
       if(correction.arr_delay_new >= 15, 1, 0) AS new_label,
       (issued_at::DATE - flight_date)::INTEGER AS days_after
FROM facts
JOIN flight_corrections AS correction USING (year, month, day_of_month, op_unique_carrier, op_carrier_fl_num, origin)
WHERE in_scope AND change_kind != 'delete' AND days_after BETWEEN 0 AND 60 AND old_label != new_label
