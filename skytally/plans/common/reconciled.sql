-- File by file, whatever the statement calls stored against the last issue of what it calls in_scope.
last_issues AS (
    SELECT file_name AS source_file, arg_max(folder, list_position(['train', 'resend', 'oot'], folder)) AS folder
    FROM drop_files
    WHERE regexp_full_match(file_name, 'T_ONTIME_REPORTING-(0[1-9]|1[0-2])_2[345]\.csv')
    GROUP BY file_name
),
delivered AS (SELECT * EXCLUDE (folder) FROM in_scope SEMI JOIN last_issues USING (source_file, folder)),
compared AS (
    SELECT source_file,
           count(*) FILTER (side = 'delivered') AS rows_delivered,
           count(*) FILTER (side = 'stored') AS rows_stored,
           count(*) FILTER (side = 'lost') AS rows_lost,
           count(*) FILTER (side = 'surplus') AS rows_surplus
    FROM (
        SELECT source_file, 'delivered' AS side FROM delivered
        UNION ALL SELECT source_file, 'stored' FROM stored
        UNION ALL SELECT source_file, 'lost' FROM (FROM delivered EXCEPT ALL FROM stored)
        UNION ALL SELECT source_file, 'surplus' FROM (FROM stored EXCEPT ALL FROM delivered)
    )
    GROUP BY source_file
),
reconciled AS (
    SELECT *,
           CASE WHEN rows_stored = 0 THEN 'not_loaded' WHEN rows_delivered = 0 THEN 'not_delivered'
                WHEN rows_lost + rows_surplus = 0 THEN 'match' ELSE 'differs' END AS status
    FROM compared
)
