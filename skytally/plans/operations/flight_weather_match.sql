WITH
{{facts}},
matches AS (
    SELECT record_id, weather_readings.*
    FROM facts
    JOIN weather_readings
      ON airport_code = origin AND observed_at BETWEEN scheduled_at - INTERVAL 360 MINUTE AND scheduled_at
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY observed_at DESC, reading_id DESC) = 1
)
SELECT record_id, origin, scheduled_at, reading_id, observed_at, temp_f, wind_kt, visibility_mi, precip_in
FROM facts LEFT JOIN matches USING (record_id)
WHERE leaves
