-- A surrogate key counts the members first seen up to and including this record's own.
WITH first_seen AS (
    SELECT
        *,
        min(src_pos) FILTER (date_lookup_key <> 'UNKNOWN')
            OVER (PARTITION BY date_lookup_key) AS date_pos,
        min(src_pos) FILTER (airport_lookup_key <> 'UNKNOWN')
            OVER (PARTITION BY airport_lookup_key) AS airport_pos,
        min(src_pos) FILTER (region_code <> 'UNKNOWN')
            OVER (PARTITION BY region_code) AS region_pos,
        min(src_pos) FILTER (country_code <> 'UNKNOWN')
            OVER (PARTITION BY country_code) AS country_pos,
        min(src_pos) FILTER (passenger_lookup_key <> 'UNKNOWN')
            OVER (PARTITION BY passenger_lookup_key) AS passenger_pos,
        min(src_pos) FILTER (flight_status <> 'UNKNOWN')
            OVER (PARTITION BY flight_status) AS status_pos
    FROM integrate_flight_records
)
SELECT
    *,
    row_number() OVER (ORDER BY src_pos) AS fact_id,
    if(date_pos IS NULL, 0, dense_rank() OVER (ORDER BY date_pos)) AS date_key,
    if(airport_pos IS NULL, 0, dense_rank() OVER (ORDER BY airport_pos)) AS airport_key,
    if(region_pos IS NULL, 0, dense_rank() OVER (ORDER BY region_pos)) AS region_key,
    if(country_pos IS NULL, 0, dense_rank() OVER (ORDER BY country_pos)) AS country_key,
    if(passenger_pos IS NULL, 0, dense_rank() OVER (ORDER BY passenger_pos)) AS passenger_key,
    if(status_pos IS NULL, 0, dense_rank() OVER (ORDER BY status_pos)) AS flight_status_key
FROM first_seen
