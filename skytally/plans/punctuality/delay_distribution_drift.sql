WITH
{{facts}},
binned AS (
    SELECT airport, year, year_month, count(*) AS total,
           if(arr_delay_new IS NULL, 13, least(greatest(floor(arr_delay_new / 15), 0), 12)) AS bin
    FROM facts
    WHERE in_scope AND flight_date IS NOT NULL
    GROUP BY ALL
),
grid AS (SELECT *, unnest(range(14)) AS bin FROM (SELECT DISTINCT airport, year_month FROM binned WHERE year = 2024)),
shares AS (
    SELECT airport,
           grid.year_month,
           sum(if(binned.year_month = grid.year_month, total, 0))::BIGINT AS in_month,
           sum(if(year = 2023, total, 0))::BIGINT AS baseline_flights,
           (sum(if(binned.year_month = grid.year_month AND binned.bin = grid.bin, total, 0)) + 1)
               / (in_month + 14) AS p,
           (sum(if(year = 2023 AND binned.bin = grid.bin, total, 0)) + 1) / (baseline_flights + 14) AS q
    FROM grid JOIN binned USING (airport)
    GROUP BY airport, grid.year_month, grid.bin
)
SELECT airport, year_month, in_month AS flights, baseline_flights, sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY ALL
