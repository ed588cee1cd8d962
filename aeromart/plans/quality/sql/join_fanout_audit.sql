-- Runs the careless join for real and counts what comes out.
SELECT
    f.departure_airport_code,
    count(DISTINCT f.src_pos) AS flight_rows,
    count(DISTINCT a.src_pos) AS listing_rows,
    count(*) // count(DISTINCT f.src_pos) AS copies_per_flight,
    count(*) - count(DISTINCT f.src_pos) AS surplus_rows
FROM stage_flights AS f
JOIN stage_airports AS a ON a.iata_code = f.departure_airport_code
LEFT JOIN stage_navaids AS n ON n.associated_airport = a.airport_ident
GROUP BY f.departure_airport_code
HAVING surplus_rows > 0
