-- The effect of each flight's winning correction, summed by month.
WITH {{facts}},
winners AS (
    SELECT *,
           coalesce(change_kind != 'delete' AND (origin IN ('JFK', 'LGA', 'EWR') OR dest IN ('JFK', 'LGA', 'EWR')),
                    false) AS stands
    FROM flight_corrections
    WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
      AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL AND origin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY year, month, day_of_month, op_unique_carrier, op_carrier_fl_num, origin
                               ORDER BY issued_at DESC, correction_id DESC) = 1
),
effects AS (
    SELECT correction_id,
           year || '-' || if(month < 10, '0', '') || month AS label,
           stands,
           stands AND coalesce(winners.arr_delay_new >= 15, false) AS stands_late,
           count(*) FILTER (in_scope) AS old_rows,
           count(*) FILTER (in_scope AND late) AS old_delayed
    FROM winners LEFT JOIN facts USING (year, month, day_of_month, op_unique_carrier, op_carrier_fl_num, origin)
    GROUP BY ALL
)
SELECT label AS year_month,
       count(*) FILTER (old_rows > 0 AND stands) AS replaced,
       count(*) FILTER (old_rows = 0 AND stands) AS added,
       count(*) FILTER (old_rows > 0 AND NOT stands) AS withdrawn,
       count(*) FILTER (old_rows = 0 AND NOT stands) AS ignored,
       sum(stands::INTEGER - old_rows)::BIGINT AS row_change,
       sum(stands_late::INTEGER - old_delayed)::BIGINT AS delayed_change
FROM effects
GROUP BY label
