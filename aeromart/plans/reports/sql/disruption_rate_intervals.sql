WITH places AS (
    SELECT
        geography_level, geography_name,
        sum(flight_record_count)::BIGINT AS n,
        sum(delayed_flag + cancelled_flag) / nullif(sum(flight_record_count), 0) AS p,
        1.959963984540054::DOUBLE AS z,
        (SELECT sum(delayed_flag + cancelled_flag) / sum(flight_record_count) FROM analysis_base)
            AS overall_rate
    FROM facts_by_place
    WHERE is_known AND geography_level IN ('Country', 'Region')
    GROUP BY geography_level, geography_name
)
SELECT
    geography_level, geography_name, n AS total_records, p AS disruption_rate,
    (2 * n * p + z * z - z * sqrt(4 * n * p * (1 - p) + z * z)) / (2 * (n + z * z)) AS rate_low,
    (2 * n * p + z * z + z * sqrt(4 * n * p * (1 - p) + z * z)) / (2 * (n + z * z)) AS rate_high,
    overall_rate,
    CASE
        WHEN rate_low > overall_rate THEN 'above'
        WHEN rate_high < overall_rate THEN 'below'
        ELSE 'inconclusive'
    END AS verdict
FROM places
WHERE p BETWEEN 0 AND 1
