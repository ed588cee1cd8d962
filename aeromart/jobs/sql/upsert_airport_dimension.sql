WITH listed AS (
    SELECT
        src_pos, upper(ident) AS ident, iata_code, name, type, municipality AS town,
        lower(scheduled_service) AS service
    FROM tidy_airports
    WHERE upper(ident) <> 'UNKNOWN'
    QUALIFY src_pos = max(src_pos) OVER (PARTITION BY upper(ident))
)
SELECT
    airport_key,
    airport_ident,
    coalesce(name, a.airport_name) AS airport_name,
    coalesce(type, a.airport_type) AS airport_type,
    coalesce(town, a.municipality) AS municipality,
    coalesce(service, a.scheduled_service) AS scheduled_service,
    if(
        name <> a.airport_name OR type <> a.airport_type
            OR town <> a.municipality OR service <> a.scheduled_service,
        'updated', 'unchanged'
    ) AS action
FROM dw_airport AS a
LEFT JOIN listed ON ident = airport_ident
UNION ALL
SELECT
    (SELECT coalesce(max(airport_key), 0) FROM dw_airport) + row_number() OVER (ORDER BY src_pos),
    ident, coalesce(name, 'Unknown Airport'), coalesce(type, 'Unknown'), coalesce(town, 'Unknown'),
    coalesce(service, 'unknown'), 'inserted'
FROM listed
WHERE iata_code IS NOT NULL AND ident NOT IN (SELECT airport_ident FROM dw_airport)
