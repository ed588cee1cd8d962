SELECT
    src_pos,
    upper(code) AS region_code,
    coalesce(name, 'Unknown Region') AS region_name,
    upper(iso_country) AS country_code,
    upper(continent) AS continent_code,
    coalesce(continent_label, 'Unknown') AS continent_name
FROM tidy_regions
LEFT JOIN continent_codes ON spelling = upper(continent)
