SELECT
    src_pos,
    id AS navaid_id,
    filename,
    upper(ident) AS ident,
    name AS navaid_name,
    upper(type) AS navaid_type,
    upper(iso_country) AS iso_country,
    coalesce(upper(usage_type), 'UNKNOWN') AS usage_type,
    coalesce(upper(power), 'UNKNOWN') AS power,
    upper(associated_airport) AS associated_airport
FROM tidy_navaids
