WITH
records AS (FROM flights WHERE year = 2024 AND month IN (6, 7, 8)),
{{bronze}}
SELECT * FROM bronze
