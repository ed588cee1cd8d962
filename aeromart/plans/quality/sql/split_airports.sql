WITH places AS (
    SELECT airport_key, country_key, region_key, sum(flight_record_count) AS records
    FROM dw_fact
    GROUP BY ALL
)
SELECT
    airport_key,
    airport_name,
    count(*) OVER airport AS place_count,
    country_key AS main_country_key,
    region_key AS main_region_key,
    (sum(records) OVER airport)::BIGINT AS total_records,
    (sum(records) OVER airport - records)::BIGINT AS stray_records
FROM places
LEFT JOIN dw_airport USING (airport_key)
WINDOW airport AS (PARTITION BY airport_key)
QUALIFY place_count > 1
    AND row_number() OVER (airport ORDER BY records DESC, country_key, region_key) = 1
