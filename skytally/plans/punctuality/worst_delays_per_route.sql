WITH
{{facts}},
delays AS (
    SELECT *, [carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay] AS causes
    FROM facts
    WHERE in_scope AND late AND origin IS NOT NULL AND dest IS NOT NULL
)
SELECT origin,
       dest,
       (row_number() OVER (PARTITION BY origin, dest ORDER BY arr_delay_new DESC, record_id))::INTEGER AS place,
       record_id,
       flight_date,
       op_unique_carrier AS carrier,
       arr_delay_new,
       ['carrier_delay', 'weather_delay', 'nas_delay', 'security_delay', 'late_aircraft_delay'][
           if(list_max(causes) > 0, list_position(causes, list_max(causes)), NULL)
       ] AS main_cause
FROM delays
QUALIFY place <= 5
