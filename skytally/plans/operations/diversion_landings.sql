WITH landings(wide_id, landing_no, airport, airport_id, wheels_on, ground_minutes, wheels_off, onward_tail, origin) AS (
    SELECT wide_id, 1, div1airport, div1airportid, div1wheelson, div1totalgtime, div1wheelsoff, div1tailnum, origin
    FROM wide_records
    UNION ALL
    SELECT wide_id, 2, div2airport, div2airportid, div2wheelson, div2totalgtime, div2wheelsoff, div2tailnum, origin
    FROM wide_records
    UNION ALL
    SELECT wide_id, 3, div3airport, div3airportid, div3wheelson, div3totalgtime, div3wheelsoff, div3tailnum, origin
    FROM wide_records
    UNION ALL
    SELECT wide_id, 4, div4airport, div4airportid, div4wheelson, div4totalgtime, div4wheelsoff, div4tailnum, origin
    FROM wide_records
    UNION ALL
    SELECT wide_id, 5, div5airport, div5airportid, div5wheelson, div5totalgtime, div5wheelsoff, div5tailnum, origin
    FROM wide_records
)
SELECT * EXCLUDE (origin),
       coalesce(lag(airport) OVER journey, origin) AS came_from,
       lead(airport) OVER journey IS NULL AS is_last
FROM landings
WHERE airport IS NOT NULL
WINDOW journey AS (PARTITION BY wide_id ORDER BY landing_no)
