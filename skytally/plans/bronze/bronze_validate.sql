WITH
records AS (FROM flights),
{{checks}}
SELECT * FROM checks
