SELECT passenger_key, passenger_id, first_name, last_name, gender, age, age_group, nationality
FROM keyed_flight_records
WHERE src_pos = passenger_pos
UNION ALL
SELECT 0, NULL, NULL, NULL, 'Unknown', NULL, 'Unknown', 'Unknown'
