WITH
{{facts}},
bad_months AS (
    SELECT op_unique_carrier, op_carrier_fl_num, origin, dest, year_month, year * 12 + month AS month_number,
           count(*) AS total, count(*) FILTER (late) AS total_late
    FROM facts
    WHERE in_scope AND COLUMNS(['flight_date', 'op_unique_carrier', 'op_carrier_fl_num', 'origin', 'dest']) IS NOT NULL
    GROUP BY ALL
    HAVING total >= 5 AND total_late > total / 2
),
openings AS (
    SELECT *, month_number - lag(month_number) OVER service IS DISTINCT FROM 1 AS opens
    FROM bad_months
    WINDOW service AS (PARTITION BY op_unique_carrier, op_carrier_fl_num, origin, dest ORDER BY month_number)
),
runs AS (
    SELECT *, max(if(opens, year_month, NULL)) OVER service AS first_month
    FROM openings
    WINDOW service AS (PARTITION BY op_unique_carrier, op_carrier_fl_num, origin, dest ORDER BY month_number)
)
SELECT op_unique_carrier, op_carrier_fl_num, origin, dest, first_month, max(year_month) AS last_month,
       count(*)::INTEGER AS run_months, sum(total)::BIGINT AS flights, sum(total_late)::BIGINT AS delayed
FROM runs
GROUP BY ALL
