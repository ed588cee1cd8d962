SELECT
    src_pos, f.passenger_id, f.first_name, f.last_name, s.gender, a.age, a.age_group,
    coalesce(f.nationality, 'Unknown') AS nationality,
    coalesce(f.airport_name, 'Unknown Airport') AS airport_name,
    coalesce(upper(f.airport_country_code), 'UNKNOWN') AS airport_country_code,
    coalesce(f.country_name, 'Unknown Country') AS country_name,
    coalesce(upper(f.airport_continent), 'UNKNOWN') AS airport_continent_code,
    coalesce(continent_label, 'Unknown') AS airport_continent_name,
    f.continents, d.full_date AS departure_date, d.month, d.quarter, d.year,
    upper(f.arrival_airport) AS departure_airport_code,
    f.pilot_name, s.flight_status
FROM tidy_flights AS f
JOIN conform_status_gender AS s USING (src_pos)
JOIN band_passenger_ages AS a USING (src_pos)
JOIN parse_departure_dates AS d USING (src_pos)
LEFT JOIN continent_codes ON spelling = upper(f.airport_continent)
