WITH airports AS (
    SELECT airport_key, airport_name, country_code, coalesce(sum(flight_record_count), 0) AS records
    FROM dw_airport
    LEFT JOIN dw_fact USING (airport_key)
    GROUP BY ALL
)
SELECT
    airport_name,
    count(*) AS airport_count,
    count(DISTINCT country_code) AS country_count,
    sum(records)::BIGINT AS total_records,
    max(records)::BIGINT AS largest_airport_records
FROM airports
WHERE airport_name <> 'Unknown Airport'
GROUP BY airport_name
HAVING count(*) >= 2
