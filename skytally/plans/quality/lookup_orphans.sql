WITH orphans(field_name, code, airport_id, record_id) AS (
    SELECT 'op_unique_carrier', op_unique_carrier, NULL::BIGINT, record_id
    FROM flights ANTI JOIN carriers ON op_unique_carrier = carrier_code
    UNION ALL
    SELECT 'origin', origin, origin_airport_id, record_id
    FROM flights ANTI JOIN airports ON origin = airport_code AND origin_airport_id = airport_id
    UNION ALL
    SELECT 'dest', dest, dest_airport_id, record_id
    FROM flights ANTI JOIN airports ON dest = airport_code AND dest_airport_id = airport_id
)
SELECT field_name, code, airport_id, count(*) AS flights, min(record_id) AS first_record_id FROM orphans GROUP BY ALL
