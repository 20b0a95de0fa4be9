-- The 24 months of the history.
history AS (
    SELECT start::DATE AS first_day,
           strftime(start, '%Y-%m') AS year_month,
           strftime(start, 'T_ONTIME_REPORTING-%m_%y.csv') AS file_name
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS months(start)
)
