-- The bronze rows per delivered file and month.
{{bronze}},
lineage AS (
    SELECT source_file,
           year_month,
           count(*) AS flights,
           count(*) FILTER (ARR_DELAY_NEW >= 15) AS delayed,
           count(*) FILTER (IsPublicHoliday = 1) AS holiday_flights,
           coalesce(sum(ARR_DELAY_NEW), 0) AS delay_minutes
    FROM bronze
    GROUP BY ALL
)
