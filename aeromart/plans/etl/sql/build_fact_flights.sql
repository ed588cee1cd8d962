SELECT
    fact_id, date_key, airport_key, region_key, country_key, passenger_key, flight_status_key,
    1 AS flight_record_count, delayed_flag, cancelled_flag, ontime_flag
FROM keyed_flight_records
JOIN conform_status_gender USING (src_pos)
