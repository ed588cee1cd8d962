SELECT
    iata_code AS departure_airport_code,
    count(*) AS flight_rows,
    count(*) FILTER (lower(airport_name) = lower(airport_name_ref)) AS name_agrees,
    count(*) FILTER (lower(airport_name) <> lower(airport_name_ref)) AS name_differs,
    count(*) FILTER (airport_name IS NULL OR airport_name_ref IS NULL) AS name_missing,
    count(*) FILTER (upper(airport_country_code) <> country_code) AS country_differs
FROM tidy_flights
JOIN latest_listings ON iata_code = upper(arrival_airport)
GROUP BY iata_code
