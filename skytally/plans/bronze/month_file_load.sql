WITH
{{csv_records}},
records AS (FROM csv_records WHERE folder = 'train' AND source_file = 'T_ONTIME_REPORTING-01_23.csv'),
{{bronze}}
SELECT * EXCLUDE (folder, source_file, year_month, sort_time, is_delayed_15, "DayOfWeek", IsWeekend, IsPublicHoliday),
       source_file
FROM bronze
