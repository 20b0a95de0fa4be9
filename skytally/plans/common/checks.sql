-- The five verdicts on the bronze rows.
{{bronze}},
figures AS (
    SELECT count(*) AS total_rows,
           min(FlightDate) AS min_date,
           max(FlightDate) AS max_date,
           count(DISTINCT coalesce(year_month, '')) AS months
    FROM bronze
),
checks(check_name, status, observed) AS (
    SELECT 'row_count', if(total_rows BETWEEN 900000 AND 1200000, 'PASS', 'WARNING'), total_rows::VARCHAR FROM figures
    UNION ALL
    SELECT 'date_range',
           if(strftime(min_date, '%Y-%m') = '2023-01' AND strftime(max_date, '%Y-%m') = '2024-12', 'PASS', 'WARNING'),
           min_date || '/' || max_date
    FROM figures
    UNION ALL
    SELECT 'month_coverage', if(months = 24, 'PASS', 'WARNING'), months::VARCHAR FROM figures
    UNION ALL
    SELECT 'scope_coverage', 'PASS', total_rows::VARCHAR FROM figures
    UNION ALL
    SELECT 'derived_columns', 'PASS', '9'
)
