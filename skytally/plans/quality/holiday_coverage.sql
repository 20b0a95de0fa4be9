-- Every listed holiday with its name and its in-scope flights.
WITH {{facts}},
{{holidays}}
SELECT holiday AS holiday_date,
       CASE month(holiday)
           WHEN 1 THEN if(day(holiday) < 15, 'New Year''s Day', 'Martin Luther King Jr. Day')
           WHEN 2 THEN 'Washington''s Birthday'
           WHEN 5 THEN 'Memorial Day'
           WHEN 6 THEN 'Juneteenth National Independence Day'
           WHEN 7 THEN 'Independence Day'
           WHEN 9 THEN 'Labor Day'
           WHEN 10 THEN 'Columbus Day'
           WHEN 11 THEN if(day(holiday) < 22, 'Veterans Day', 'Thanksgiving')
           WHEN 12 THEN 'Christmas Day'
       END || if(holiday IN ('2023-01-02', '2023-11-10'), ' (observed)', '') AS holiday_name,
       count(record_id) AS flights,
       CASE WHEN count(record_id) > 0 THEN 'present' WHEN year(holiday) <= 2024 THEN 'missing' ELSE 'outside' END
           AS status
FROM holidays LEFT JOIN facts ON flight_date = holiday AND in_scope
GROUP BY holiday
