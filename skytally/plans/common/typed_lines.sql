-- The values of each line, put side by side.
SELECT max(as_int) FILTER (name = 'YEAR') AS year,
       max(as_int) FILTER (name = 'MONTH') AS month,
       max(as_int) FILTER (name = 'DAY_OF_MONTH') AS day_of_month,
       max(text) FILTER (name = 'OP_UNIQUE_CARRIER') AS op_unique_carrier,
       max(text) FILTER (name = 'TAIL_NUM') AS tail_num,
       max(as_int) FILTER (name = 'OP_CARRIER_FL_NUM') AS op_carrier_fl_num,
       max(as_bigint) FILTER (name = 'ORIGIN_AIRPORT_ID') AS origin_airport_id,
       max(text) FILTER (name = 'ORIGIN') AS origin,
       max(text) FILTER (name = 'ORIGIN_CITY_NAME') AS origin_city_name,
       max(as_bigint) FILTER (name = 'DEST_AIRPORT_ID') AS dest_airport_id,
       max(text) FILTER (name = 'DEST') AS dest,
       max(text) FILTER (name = 'DEST_CITY_NAME') AS dest_city_name,
       max(as_int) FILTER (name = 'CRS_DEP_TIME') AS crs_dep_time,
       max(as_double) FILTER (name = 'DEP_TIME') AS dep_time,
       max(as_double) FILTER (name = 'DEP_DELAY_NEW') AS dep_delay_new,
       max(as_double) FILTER (name = 'TAXI_OUT') AS taxi_out,
       max(as_double) FILTER (name = 'TAXI_IN') AS taxi_in,
       max(as_int) FILTER (name = 'CRS_ARR_TIME') AS crs_arr_time,
       max(as_double) FILTER (name = 'ARR_TIME') AS arr_time,
       max(as_double) FILTER (name = 'ARR_DELAY_NEW') AS arr_delay_new,
       max(as_double) FILTER (name = 'CANCELLED') AS cancelled,
       max(text) FILTER (name = 'CANCELLATION_CODE') AS cancellation_code,
       max(as_double) FILTER (name = 'DIVERTED') AS diverted,
       max(as_double) FILTER (name = 'CRS_ELAPSED_TIME') AS crs_elapsed_time,
       max(as_double) FILTER (name = 'ACTUAL_ELAPSED_TIME') AS actual_elapsed_time,
       max(as_double) FILTER (name = 'DISTANCE') AS distance,
       max(as_double) FILTER (name = 'CARRIER_DELAY') AS carrier_delay,
       max(as_double) FILTER (name = 'WEATHER_DELAY') AS weather_delay,
       max(as_double) FILTER (name = 'NAS_DELAY') AS nas_delay,
       max(as_double) FILTER (name = 'SECURITY_DELAY') AS security_delay,
       max(as_double) FILTER (name = 'LATE_AIRCRAFT_DELAY') AS late_aircraft_delay,
       file_name AS source_file,
       folder,
       line_id
FROM csv_lines LEFT JOIN csv_values USING (line_id)
GROUP BY line_id, file_name, folder
