WITH
drop_files AS (FROM wide_drop_files),
drop_lines AS (FROM wide_drop_lines),
{{csv_values}},
-- The publisher's name for a raw column is its own without underscores, but for these five.
renamed(publisher_name, raw_name) AS (
    VALUES ('REPORTING_AIRLINE', 'OP_UNIQUE_CARRIER'), ('TAIL_NUMBER', 'TAIL_NUM'),
           ('FLIGHT_NUMBER_REPORTING_AIRLINE', 'OP_CARRIER_FL_NUM'),
           ('DEPDELAYMINUTES', 'DEP_DELAY_NEW'), ('ARRDELAYMINUTES', 'ARR_DELAY_NEW')
),
spellings AS (
    SELECT DISTINCT raw_name, unnest([raw_name, coalesce(publisher_name, replace(raw_name, '_', ''))]) AS spelling
    FROM (SELECT upper(column_name) AS raw_name FROM (DESCRIBE SELECT * EXCLUDE (record_id, source_file) FROM flights))
    LEFT JOIN renamed USING (raw_name)
),
resolved AS (FROM csv_values LEFT JOIN spellings ON upper(name) = spelling),
others AS (
    SELECT line_id, list(name || '=' || text ORDER BY name || '=' || text) AS other_fields
    FROM resolved
    WHERE raw_name IS NULL AND name != ''
    GROUP BY line_id
),
records AS (
    WITH csv_values AS (SELECT * REPLACE (raw_name AS name) FROM resolved)
    {{typed_lines}}
),
{{bronze}}
SELECT bronze.* EXCLUDE (line_id, folder), coalesce(other_fields, []) AS other_fields
FROM bronze LEFT JOIN others USING (line_id)
