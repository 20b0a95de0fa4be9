WITH RECURSIVE
{{legs}},
linked AS (
    SELECT *,
           if(lag(dest) OVER rotation = origin AND lag(late) OVER rotation AND late_aircraft_delay > 0,
              lag(record_id) OVER rotation, NULL) AS inherits_from
    FROM legs
    WINDOW rotation AS (PARTITION BY tail_num, flight_date ORDER BY crs_dep_time)
),
chains(root, leg, inherited) AS (
    SELECT record_id, record_id, NULL::DOUBLE FROM linked WHERE inherits_from IS NULL
    UNION ALL
    SELECT root, record_id, late_aircraft_delay FROM chains JOIN linked ON inherits_from = leg
)
SELECT record_id, tail_num, flight_date, origin, arr_delay_new,
       count(*) AS later_legs, sum(inherited) AS knock_on_minutes
FROM chains JOIN legs ON record_id = root
WHERE leg != root
GROUP BY ALL
