SELECT DISTINCT * EXCLUDE (record_id, source_file)
FROM flights
WHERE origin IN ('JFK', 'LGA', 'EWR') OR dest IN ('JFK', 'LGA', 'EWR')
