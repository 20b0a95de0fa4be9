WITH
{{legs}}
SELECT record_id,
       tail_num,
       lag(record_id) OVER aircraft AS prev_record_id,
       coalesce(lag(flight_date) OVER aircraft = flight_date AND lag(dest) OVER aircraft = origin, false) AS connected,
       if(connected, lag(arr_delay_new) OVER aircraft, NULL) AS inbound_delay,
       if(connected, dep_minute - lag(arr_minute) OVER aircraft, NULL) AS ground_minutes
FROM legs
WINDOW aircraft AS (PARTITION BY tail_num ORDER BY flight_date, crs_dep_time)
