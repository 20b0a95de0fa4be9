-- The bronze rows of whatever the statement calls records.
{{holidays}},
bronze AS (
    SELECT * RENAME (
               year AS "YEAR", month AS "MONTH", day_of_month AS DAY_OF_MONTH,
               op_unique_carrier AS OP_UNIQUE_CARRIER, tail_num AS TAIL_NUM, op_carrier_fl_num AS OP_CARRIER_FL_NUM,
               origin_airport_id AS ORIGIN_AIRPORT_ID, origin AS ORIGIN, origin_city_name AS ORIGIN_CITY_NAME,
               dest_airport_id AS DEST_AIRPORT_ID, dest AS DEST, dest_city_name AS DEST_CITY_NAME,
               crs_dep_time AS CRS_DEP_TIME, dep_time AS DEP_TIME, dep_delay_new AS DEP_DELAY_NEW,
               taxi_out AS TAXI_OUT, taxi_in AS TAXI_IN,
               crs_arr_time AS CRS_ARR_TIME, arr_time AS ARR_TIME, arr_delay_new AS ARR_DELAY_NEW,
               cancelled AS CANCELLED, cancellation_code AS CANCELLATION_CODE, diverted AS DIVERTED,
               crs_elapsed_time AS CRS_ELAPSED_TIME, actual_elapsed_time AS ACTUAL_ELAPSED_TIME, distance AS DISTANCE,
               carrier_delay AS CARRIER_DELAY, weather_delay AS WEATHER_DELAY, nas_delay AS NAS_DELAY,
               security_delay AS SECURITY_DELAY, late_aircraft_delay AS LATE_AIRCRAFT_DELAY
           ),
           try(make_date(year, month, day_of_month)) AS FlightDate,
           nullif(concat_ws('-', year, if(month < 10, '0', '') || month), '') AS year_month,
           if(origin IN ('JFK', 'LGA', 'EWR'), crs_dep_time, crs_arr_time) AS sort_time,
           if(arr_delay_new >= 15, 1, 0) AS is_delayed_15,
           (dayofweek(FlightDate) + 1)::INTEGER AS "DayOfWeek",
           if(dayofweek(FlightDate) IN (0, 6), 1, 0) AS IsWeekend,
           if(FlightDate IN (SELECT holiday FROM holidays), 1, 0) AS IsPublicHoliday
    FROM records
    WHERE origin IN ('JFK', 'LGA', 'EWR') OR dest IN ('JFK', 'LGA', 'EWR')
)
