SELECT
    fact_id, flight_status, full_date, year, dw_country.country_code,
    quarter, continent_name, airport_type, scheduled_service, navaid_count_bucket, age_group,
    gender, nationality, navaid_type_group, dominant_usage_type, max_power,
    list_sort(list_filter(
        [
            concat('quarter=', quarter),
            'navaid_count_bucket=' || navaid_count_bucket,
            if(lower(continent_name) = 'unknown', NULL, 'continent_name=' || continent_name),
            if(lower(airport_type) = 'unknown', NULL, 'airport_type=' || airport_type),
            if(lower(scheduled_service) = 'unknown', NULL,
                'scheduled_service=' || scheduled_service),
            if(lower(age_group) = 'unknown', NULL, 'age_group=' || age_group)
        ],
        lambda item: item IS NOT NULL
    )) AS items
FROM dw_fact
JOIN dw_date USING (date_key)
JOIN dw_country USING (country_key)
JOIN dw_airport USING (airport_key)
JOIN dw_passenger USING (passenger_key)
JOIN dw_flight_status USING (flight_status_key)
