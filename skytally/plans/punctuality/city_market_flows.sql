WITH
{{facts}},
placed AS (
    SELECT *,
           (SELECT city_market_id FROM airports WHERE airport_id = origin_airport_id AND valid_from <= flight_date
            ORDER BY valid_from DESC, airport_seq_id DESC LIMIT 1) AS origin_market_id,
           (SELECT city_market_id FROM airports WHERE airport_id = dest_airport_id AND valid_from <= flight_date
            ORDER BY valid_from DESC, airport_seq_id DESC LIMIT 1) AS dest_market_id
    FROM facts
    WHERE flight_date IS NOT NULL
)
SELECT year_month,
       origin_market_id,
       dest_market_id,
       count(*) AS flights,
       count(*) FILTER (late) AS delayed,
       count(DISTINCT op_unique_carrier) AS carriers
FROM placed
GROUP BY ALL
