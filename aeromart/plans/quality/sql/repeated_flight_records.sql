SELECT
    min(src_pos) AS first_pos, max(src_pos) AS last_pos, count(*) AS copies, passenger_id,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM tidy_flights
GROUP BY
    passenger_id, first_name, last_name, gender, age, nationality, airport_name,
    airport_country_code, country_name, airport_continent, continents, departure_date,
    arrival_airport, pilot_name, flight_status
HAVING count(*) >= 2
