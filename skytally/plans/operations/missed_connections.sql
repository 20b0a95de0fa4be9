WITH
{{facts}}
SELECT inbound.dest AS airport,
       op_unique_carrier AS carrier,
       flight_date,
       count(*) AS connections,
       count(*) FILTER (
           inbound.was_cancelled OR outbound.was_cancelled OR inbound.was_diverted
           OR outbound.dep_minute - inbound.arr_minute
              + floor(coalesce(outbound.dep_delay_new, 0)) - floor(coalesce(inbound.arr_delay_new, 0)) < 30
       ) AS missed
FROM facts AS inbound JOIN facts AS outbound USING (flight_date, op_unique_carrier)
WHERE inbound.enters
  AND inbound.dest = outbound.origin
  AND inbound.record_id != outbound.record_id
  AND outbound.dep_minute - inbound.arr_minute BETWEEN 45 AND 180
  AND (inbound.crs_dep_time > inbound.crs_arr_time) IS NOT TRUE
GROUP BY ALL
