WITH
{{facts}},
verdicts AS (
    SELECT record_id,
           source_file,
           flight_date IS NULL AS no_date,
           (regexp_full_match(origin, '[A-Z]{3}') AND regexp_full_match(dest, '[A-Z]{3}')) IS NOT TRUE AS no_airport,
           origin = dest AS same_airport,
           dep_minute IS NULL OR arr_minute IS NULL AS bad_clock,
           dep_delay_new < 0 OR arr_delay_new < 0 AS negative_delay,
           was_cancelled AND arr_delay_new IS NOT NULL AS cancelled_but_arrived,
           arr_delay_new IS NULL AND NOT was_cancelled AND NOT was_diverted AS no_outcome,
           late AND abs(arr_delay_new - (coalesce(carrier_delay, 0) + coalesce(weather_delay, 0)
                                         + coalesce(nas_delay, 0) + coalesce(security_delay, 0)
                                         + coalesce(late_aircraft_delay, 0))) > 0.5 AS cause_sum
    FROM facts
)
SELECT record_id, rule_name, source_file
FROM verdicts UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (record_id, source_file))))
WHERE broken
