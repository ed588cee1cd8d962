SELECT
    country_code, flight_status, count(*) AS aged_records,
    quantile_disc(age, 0.25) AS age_p25,
    quantile_disc(age, 0.5) AS age_p50,
    quantile_disc(age, 0.75) AS age_p75
FROM dw_fact
JOIN dw_country USING (country_key)
JOIN dw_flight_status USING (flight_status_key)
JOIN dw_passenger USING (passenger_key)
WHERE age IS NOT NULL
GROUP BY country_code, flight_status
