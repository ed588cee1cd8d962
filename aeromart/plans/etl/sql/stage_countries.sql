SELECT
    src_pos,
    upper(code) AS country_code,
    coalesce(name, 'Unknown Country') AS country_name,
    upper(continent) AS continent_code,
    coalesce(continent_label, 'Unknown') AS continent_name
FROM tidy_countries
LEFT JOIN continent_codes ON spelling = upper(continent)
