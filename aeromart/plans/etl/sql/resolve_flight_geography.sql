SELECT
    f.src_pos,
    coalesce(r.region_code, 'UNKNOWN') AS region_code,
    coalesce(r.region_name, 'Unknown Region') AS region_name,
    coalesce(a.country_code, f.airport_country_code) AS country_code,
    CASE WHEN c.src_pos IS NULL THEN f.country_name ELSE c.country_name END AS country_name,
    CASE
        WHEN r.src_pos IS NOT NULL THEN r.continent_name
        WHEN c.src_pos IS NOT NULL THEN c.continent_name
        WHEN a.src_pos IS NOT NULL THEN a.continent_name
        ELSE f.airport_continent_name
    END AS continent_name
FROM stage_flights AS f
LEFT JOIN latest_listings AS a ON a.iata_code = f.departure_airport_code
LEFT JOIN latest_regions AS r ON r.region_code = a.region_code
LEFT JOIN latest_countries AS c ON c.country_code = coalesce(a.country_code, f.airport_country_code)
