WITH
records AS (FROM flights),
{{bronze}}
SELECT * FROM bronze
