WITH compared AS (
    SELECT fact_id, src_pos, unnest([
        ('full_date', date_key, r.full_date::VARCHAR, d.full_date::VARCHAR),
        ('country_name', country_key, r.country_name, c.country_name),
        ('continent_name', country_key, r.continent_name, c.continent_name),
        ('region_name', region_key, r.region_name, g.region_name),
        ('airport_name', airport_key, r.airport_name, a.airport_name),
        ('airport_type', airport_key, r.airport_type, a.airport_type),
        ('scheduled_service', airport_key, r.scheduled_service, a.scheduled_service),
        ('navaid_count_bucket', airport_key, r.navaid_count_bucket, a.navaid_count_bucket),
        ('navaid_type_group', airport_key, r.navaid_type_group, a.navaid_type_group),
        ('age_group', passenger_key, r.age_group, p.age_group),
        ('gender', passenger_key, r.gender, p.gender),
        ('nationality', passenger_key, r.nationality, p.nationality),
        ('flight_status', flight_status_key, r.flight_status, s.flight_status)
    ]) AS pair
    FROM (SELECT *, row_number() OVER (ORDER BY src_pos) AS fact_id FROM integrate_flight_records) AS r
    JOIN build_fact_flights USING (fact_id)
    JOIN build_dim_date AS d USING (date_key)
    JOIN build_dim_country AS c USING (country_key)
    JOIN build_dim_region AS g USING (region_key)
    JOIN build_dim_airport AS a USING (airport_key)
    JOIN build_dim_passenger AS p USING (passenger_key)
    JOIN build_dim_flight_status AS s USING (flight_status_key)
)
SELECT
    fact_id, src_pos, pair[1] AS attribute, pair[2] AS member_key,
    pair[3] AS record_value, pair[4] AS star_value
FROM compared
WHERE pair[3] IS DISTINCT FROM pair[4]
