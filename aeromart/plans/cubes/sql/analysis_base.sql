SELECT
    fact_id, date_key, full_date, year, quarter, month, month_name,
    country_key, dw_country.country_code, country_name, dw_country.continent_name,
    region_key, dw_region.region_code, region_name,
    airport_key, airport_ident, airport_name, departure_airport_code,
    navaid_count_bucket, navaid_type_group, has_navaid,
    passenger_key, age_group, gender, nationality, flight_status_key, flight_status,
    flight_record_count, delayed_flag, cancelled_flag, ontime_flag
FROM dw_fact
JOIN dw_date USING (date_key)
JOIN dw_country USING (country_key)
JOIN dw_region USING (region_key)
JOIN dw_airport USING (airport_key)
JOIN dw_passenger USING (passenger_key)
JOIN dw_flight_status USING (flight_status_key)
