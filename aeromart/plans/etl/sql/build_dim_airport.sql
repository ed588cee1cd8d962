SELECT
    airport_key, airport_ident, airport_name, departure_airport_code, airport_type, municipality,
    scheduled_service, region_code, country_code, has_navaid, navaid_count, navaid_count_bucket,
    navaid_type_group, dominant_usage_type, max_power
FROM keyed_flight_records
WHERE src_pos = airport_pos
UNION ALL
SELECT
    0, 'UNKNOWN', 'Unknown Airport', NULL, 'Unknown', 'Unknown',
    'unknown', 'UNKNOWN', 'UNKNOWN', 'N', 0, '0',
    'No Navaid', 'UNKNOWN', 'UNKNOWN'
