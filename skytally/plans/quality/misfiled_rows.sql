WITH named AS (
    SELECT *,
           regexp_full_match(source_file, 'T_ONTIME_REPORTING-(0[1-9]|1[0-2])_[0-9]{2}\.csv') AS well_named,
           if(well_named, try_cast(source_file[20:21] AS INTEGER), NULL) AS file_month,
           if(well_named, 2000 + try_cast(source_file[23:24] AS INTEGER), NULL) AS file_year
    FROM flights
)
SELECT source_file,
       year,
       month,
       count(*) AS flights,
       if(month BETWEEN 1 AND 12, (file_year - year) * 12 + file_month - month, NULL) AS months_late
FROM named
WHERE (year = file_year AND month = file_month) IS NOT TRUE
GROUP BY ALL
