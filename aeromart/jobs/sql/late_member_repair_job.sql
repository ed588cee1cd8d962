SELECT
    fact_id,
    6 - list_count([
        d.date_key, c.country_key, r.region_key, a.airport_key, p.passenger_key, s.flight_status_key
    ])::INTEGER AS placeholder_count,
    full_date,
    if(c.country_key IS NULL, 'Unknown Country', country_name) AS country_name,
    if(r.region_key IS NULL, 'Unknown Region', region_name) AS region_name,
    f.airport_key,
    if(a.airport_key IS NULL, 'Unknown Airport', airport_name) AS airport_name,
    if(a.airport_key IS NULL, '0', navaid_count_bucket) AS navaid_count_bucket,
    f.passenger_key,
    if(p.passenger_key IS NULL, 'Unknown', age_group) AS age_group,
    if(p.passenger_key IS NULL, 'Unknown', gender) AS gender,
    if(s.flight_status_key IS NULL, 'Unknown', flight_status) AS flight_status
FROM dw_fact AS f
LEFT JOIN dw_date AS d ON d.date_key = f.date_key
LEFT JOIN dw_country AS c ON c.country_key = f.country_key
LEFT JOIN dw_region AS r ON r.region_key = f.region_key
LEFT JOIN dw_airport AS a ON a.airport_key = f.airport_key
LEFT JOIN dw_passenger AS p ON p.passenger_key = f.passenger_key
LEFT JOIN dw_flight_status AS s ON s.flight_status_key = f.flight_status_key
WHERE placeholder_count > 0
