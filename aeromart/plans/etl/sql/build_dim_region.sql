SELECT region_key, region_code, region_name, country_code, continent_name
FROM keyed_flight_records
WHERE src_pos = region_pos
UNION ALL
SELECT 0, 'UNKNOWN', 'Unknown Region', 'UNKNOWN', 'Unknown'
