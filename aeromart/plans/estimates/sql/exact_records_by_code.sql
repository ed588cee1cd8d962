SELECT upper(arrival_airport) AS departure_airport_code, count(*) AS records
FROM tidy_flights
WHERE arrival_airport IS NOT NULL
GROUP BY ALL
