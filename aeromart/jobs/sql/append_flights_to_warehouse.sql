WITH standing (dimension, business_key, member_key) AS (
    SELECT 'date_lookup_key', full_date::VARCHAR, date_key FROM dw_date
    UNION ALL SELECT 'region_code', region_code, region_key FROM dw_region
    UNION ALL SELECT 'country_code', country_code, country_key FROM dw_country
    UNION ALL SELECT 'flight_status', flight_status, flight_status_key FROM dw_flight_status
    UNION ALL
    SELECT
        'airport_lookup_key',
        coalesce(nullif(airport_ident, 'UNKNOWN'), departure_airport_code, airport_name),
        airport_key
    FROM dw_airport
    UNION ALL
    SELECT
        'passenger_lookup_key',
        coalesce(passenger_id, concat(first_name, '|', last_name)),
        passenger_key
    FROM dw_passenger
), wanted AS (
    SELECT src_pos, dimension, business_key
    FROM integrate_flight_records UNPIVOT (business_key FOR dimension IN (
        date_lookup_key, airport_lookup_key, region_code, country_code, passenger_lookup_key,
        flight_status
    ))
), added AS (
    SELECT
        dimension, business_key,
        row_number() OVER (PARTITION BY dimension ORDER BY min(src_pos)) AS place
    FROM wanted
    ANTI JOIN standing USING (dimension, business_key)
    WHERE business_key <> 'UNKNOWN'
    GROUP BY dimension, business_key
), members AS (
    SELECT dimension, business_key, min(member_key) AS member_key
    FROM standing
    WHERE business_key <> 'UNKNOWN'
    GROUP BY dimension, business_key
    UNION ALL
    SELECT dimension, business_key, coalesce(last_key, 0) + place
    FROM added
    LEFT JOIN (SELECT dimension, max(member_key) AS last_key FROM standing GROUP BY dimension)
        USING (dimension)
), keyed AS (
    SELECT
        src_pos,
        coalesce(max(member_key) FILTER (dimension = 'date_lookup_key'), 0) AS date_key,
        coalesce(max(member_key) FILTER (dimension = 'airport_lookup_key'), 0) AS airport_key,
        coalesce(max(member_key) FILTER (dimension = 'region_code'), 0) AS region_key,
        coalesce(max(member_key) FILTER (dimension = 'country_code'), 0) AS country_key,
        coalesce(max(member_key) FILTER (dimension = 'passenger_lookup_key'), 0) AS passenger_key,
        coalesce(max(member_key) FILTER (dimension = 'flight_status'), 0) AS flight_status_key
    FROM wanted
    LEFT JOIN members USING (dimension, business_key)
    GROUP BY src_pos
)
SELECT
    (SELECT coalesce(max(fact_id), 0) FROM dw_fact) + row_number() OVER (ORDER BY src_pos)
        AS fact_id,
    keyed.*, 1 AS flight_record_count, delayed_flag, cancelled_flag, ontime_flag
FROM keyed
JOIN conform_status_gender USING (src_pos)
