SELECT flight_status_key, flight_status
FROM keyed_flight_records
WHERE src_pos = status_pos
UNION ALL
SELECT 0, 'Unknown'
