SELECT
    f.src_pos,
    a.src_pos IS NOT NULL AS airport_matched,
    coalesce(a.airport_ident, f.departure_airport_code, f.airport_name) AS airport_lookup_key,
    coalesce(a.airport_ident, 'UNKNOWN') AS airport_ident,
    f.departure_airport_code,
    coalesce(a.airport_name_ref, f.airport_name) AS airport_name,
    coalesce(a.airport_type, 'Unknown') AS airport_type,
    coalesce(a.municipality, 'Unknown') AS municipality,
    coalesce(a.scheduled_service, 'unknown') AS scheduled_service
FROM stage_flights AS f
LEFT JOIN latest_listings AS a ON a.iata_code = f.departure_airport_code
