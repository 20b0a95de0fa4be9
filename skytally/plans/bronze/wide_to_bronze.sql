WITH
records AS (
    SELECT wide_id, year, month, dayofmonth AS day_of_month,
           reporting_airline AS op_unique_carrier, tail_number AS tail_num,
           flight_number_reporting_airline AS op_carrier_fl_num,
           originairportid AS origin_airport_id, origin, origincityname AS origin_city_name,
           destairportid AS dest_airport_id, dest, destcityname AS dest_city_name,
           crsdeptime AS crs_dep_time, deptime AS dep_time, depdelayminutes AS dep_delay_new,
           taxiout AS taxi_out, taxiin AS taxi_in,
           crsarrtime AS crs_arr_time, arrtime AS arr_time, arrdelayminutes AS arr_delay_new,
           cancelled, cancellationcode AS cancellation_code, diverted,
           crselapsedtime AS crs_elapsed_time, actualelapsedtime AS actual_elapsed_time, distance,
           carrierdelay AS carrier_delay, weatherdelay AS weather_delay, nasdelay AS nas_delay,
           securitydelay AS security_delay, lateaircraftdelay AS late_aircraft_delay,
           flightdate AS SRC_FLIGHT_DATE, dayofweek AS SRC_DAY_OF_WEEK
    FROM wide_records
),
{{bronze}}
SELECT * FROM bronze
