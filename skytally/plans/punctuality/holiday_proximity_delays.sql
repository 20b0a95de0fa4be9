WITH
{{holidays}},
{{facts}},
placed AS (
    SELECT *,
           (SELECT flight_date - holiday FROM holidays WHERE abs(flight_date - holiday) <= 7
            ORDER BY abs(flight_date - holiday), holiday LIMIT 1)::INTEGER AS days_from_holiday,
           if(isodow(flight_date) >= 6, 1, 0) AS is_weekend
    FROM facts
    WHERE in_scope AND flight_date IS NOT NULL
)
SELECT days_from_holiday,
       is_weekend,
       count(DISTINCT flight_date) AS dates,
       count(*) AS flights,
       count(*) FILTER (late) AS delayed,
       100 * delayed / count(*) AS delayed_pct
FROM placed
GROUP BY days_from_holiday, is_weekend
