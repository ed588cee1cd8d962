SELECT
    f.src_pos,
    coalesce(f.passenger_id, concat(f.first_name, '|', f.last_name)) AS passenger_lookup_key,
    a.airport_lookup_key,
    f.flight_status AS flight_status_lookup_key,
    coalesce(f.departure_date::VARCHAR, 'UNKNOWN') AS date_lookup_key,
    f.passenger_id, f.first_name, f.last_name, f.gender, f.age, f.age_group, f.nationality,
    f.departure_date AS full_date, f.month, f.quarter, f.year, f.flight_status,
    a.* EXCLUDE (src_pos, airport_matched, airport_lookup_key),
    g.* EXCLUDE (src_pos),
    coalesce(n.has_navaid, 'N') AS has_navaid,
    coalesce(n.navaid_count, 0) AS navaid_count,
    coalesce(n.navaid_count_bucket, '0') AS navaid_count_bucket,
    coalesce(n.navaid_type_group, 'No Navaid') AS navaid_type_group,
    coalesce(n.dominant_usage_type, 'UNKNOWN') AS dominant_usage_type,
    coalesce(n.max_power, 'UNKNOWN') AS max_power,
    f.pilot_name
FROM stage_flights AS f
JOIN resolve_flight_airports AS a ON a.src_pos = f.src_pos
JOIN resolve_flight_geography AS g ON g.src_pos = f.src_pos
LEFT JOIN latest_listings AS l ON l.iata_code = f.departure_airport_code
LEFT JOIN navaid_profiles AS n ON n.airport_ident = l.airport_ident
