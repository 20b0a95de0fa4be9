WITH dated AS (SELECT *, try(make_date(year, month, dayofmonth)) AS real_date FROM wide_records),
comparisons(field_name, wide_id, agrees) AS (
    SELECT 'quarter', wide_id, quarter = quarter(real_date) FROM dated WHERE real_date IS NOT NULL
    UNION ALL
    SELECT 'dayofweek', wide_id, dayofweek = isodow(real_date) FROM dated WHERE real_date IS NOT NULL
    UNION ALL
    SELECT 'flightdate', wide_id, flightdate = strftime(real_date, '%Y%m%d') FROM dated WHERE real_date IS NOT NULL
    UNION ALL
    SELECT 'depdel15', wide_id, depdel15 = if(depdelay >= 15, 1, 0) FROM dated WHERE depdelay IS NOT NULL
    UNION ALL
    SELECT 'departuredelaygroups', wide_id, departuredelaygroups = least(greatest(floor(depdelay / 15), -2), 12)
    FROM dated WHERE depdelay IS NOT NULL
    UNION ALL
    SELECT 'arrdel15', wide_id, arrdel15 = if(arrdelay >= 15, 1, 0) FROM dated WHERE arrdelay IS NOT NULL
    UNION ALL
    SELECT 'arrivaldelaygroups', wide_id, arrivaldelaygroups = least(greatest(floor(arrdelay / 15), -2), 12)
    FROM dated WHERE arrdelay IS NOT NULL
    UNION ALL
    SELECT 'distancegroup', wide_id, distancegroup = least(floor(distance / 250) + 1, 11)
    FROM dated WHERE distance IS NOT NULL
)
SELECT field_name,
       count(wide_id) AS checked,
       count(wide_id) FILTER (agrees IS NOT TRUE) AS mismatches,
       min(wide_id) FILTER (agrees IS NOT TRUE) AS first_wide_id
FROM unnest(['quarter', 'dayofweek', 'flightdate', 'depdel15', 'departuredelaygroups', 'arrdel15', 'arrivaldelaygroups',
             'distancegroup']) AS audited(field_name)
LEFT JOIN comparisons USING (field_name)
GROUP BY ALL
