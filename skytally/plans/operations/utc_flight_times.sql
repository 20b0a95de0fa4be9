WITH
{{facts}},
zones AS (
    SELECT airport_id, time_zone FROM airports
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY valid_from DESC, airport_seq_id DESC) = 1
),
-- The departure under the offsets of the day before and of the day after. They differ around a clock change.
candidates AS (
    SELECT facts.*,
           here.time_zone AS origin_zone,
           there.time_zone AS dest_zone,
           timezone('UTC', timezone(origin_zone, scheduled_at - INTERVAL 1 DAY)) + INTERVAL 1 DAY AS by_old_offset,
           timezone('UTC', timezone(origin_zone, scheduled_at + INTERVAL 1 DAY)) - INTERVAL 1 DAY AS by_new_offset
    FROM facts
    LEFT JOIN zones AS here ON here.airport_id = origin_airport_id
    LEFT JOIN zones AS there ON there.airport_id = dest_airport_id
)
SELECT record_id,
       if(timezone(origin_zone, timezone('UTC', by_new_offset)) = scheduled_at
          AND timezone(origin_zone, timezone('UTC', by_old_offset)) != scheduled_at,
          by_new_offset, by_old_offset) AS sched_dep_utc,
       sched_dep_utc + to_minutes(if(floor(crs_elapsed_time) BETWEEN 1 AND 1440, floor(crs_elapsed_time), NULL)::BIGINT)
           AS sched_arr_utc,
       timezone(dest_zone, timezone('UTC', sched_arr_utc)) AS sched_arr_local,
       (sched_arr_local::DATE - flight_date)::INTEGER AS day_shift
FROM candidates
