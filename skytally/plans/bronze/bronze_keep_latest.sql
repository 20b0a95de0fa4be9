SELECT *, count(*) OVER flight AS versions
FROM flights
WHERE origin IN ('JFK', 'LGA', 'EWR') OR dest IN ('JFK', 'LGA', 'EWR')
WINDOW flight AS (
    PARTITION BY year, month, day_of_month, op_unique_carrier, op_carrier_fl_num, origin,
                 if(year IS NULL OR month IS NULL OR day_of_month IS NULL OR op_unique_carrier IS NULL
                    OR op_carrier_fl_num IS NULL OR origin IS NULL, record_id, NULL)
)
QUALIFY record_id = max(record_id) OVER flight
