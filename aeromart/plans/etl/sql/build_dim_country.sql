SELECT country_key, country_code, country_name, continent_name
FROM keyed_flight_records
WHERE src_pos = country_pos
UNION ALL
SELECT 0, 'UNKNOWN', 'Unknown Country', 'Unknown'
