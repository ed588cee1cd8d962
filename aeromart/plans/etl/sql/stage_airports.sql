SELECT
    src_pos,
    upper(ident) AS airport_ident,
    coalesce(type, 'Unknown') AS airport_type,
    name AS airport_name_ref,
    upper(continent) AS continent_code,
    coalesce(continent_label, 'Unknown') AS continent_name,
    upper(iso_country) AS country_code,
    upper(iso_region) AS region_code,
    coalesce(municipality, 'Unknown') AS municipality,
    coalesce(lower(scheduled_service), 'unknown') AS scheduled_service,
    upper(iata_code) AS iata_code
FROM tidy_airports
LEFT JOIN continent_codes ON spelling = upper(continent)
