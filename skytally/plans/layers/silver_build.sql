-- The statements of other queries are applied to the merged rows, which stand in for their flights under new ids.
WITH
merged AS ({{../bronze/bronze_merge_corrections}}),
standing AS MATERIALIZED (
    SELECT *, row_number() OVER () AS flight_id
    FROM merged
    WHERE op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
    QUALIFY record_id IS NOT DISTINCT FROM
            max(record_id) OVER (PARTITION BY year, month, day_of_month, op_unique_carrier, op_carrier_fl_num, origin)
)
FROM (
    WITH
    flights AS (SELECT * EXCLUDE (year_month) REPLACE (flight_id AS record_id), '' AS source_file FROM standing),
    violations AS ({{../quality/record_rule_violations}}),
    times AS ({{../operations/utc_flight_times}})
    SELECT standing.* EXCLUDE (flight_id),
           CASE WHEN cancelled = 1 THEN 'cancelled' WHEN diverted = 1 THEN 'diverted'
                WHEN arr_delay_new >= 15 THEN 'delayed' ELSE 'on_time' END AS outcome,
           (SELECT carrier_name FROM carriers WHERE carrier_code = op_unique_carrier) AS carrier_name,
           (SELECT city_market_id FROM airports WHERE airport_id = origin_airport_id AND valid_from <= FlightDate
            ORDER BY valid_from DESC, airport_seq_id DESC LIMIT 1) AS origin_market_id,
           (SELECT city_market_id FROM airports WHERE airport_id = dest_airport_id AND valid_from <= FlightDate
            ORDER BY valid_from DESC, airport_seq_id DESC LIMIT 1) AS dest_market_id,
           sched_dep_utc,
           sched_arr_utc
    FROM standing JOIN times ON times.record_id = flight_id
    WHERE flight_id NOT IN (SELECT record_id FROM violations)
)
