WITH segments AS (
    SELECT
        quarter, continent_name, age_group, flight_status,
        sum(flight_record_count)::BIGINT AS status_count,
        sum(sum(flight_record_count)) OVER (PARTITION BY quarter, continent_name, age_group)
            AS segment_sum
    FROM analysis_base
    GROUP BY quarter, continent_name, age_group, flight_status
)
SELECT
    * EXCLUDE (segment_sum),
    (status_count * 20000 + segment_sum) // nullif(2 * segment_sum, 0) / 10000 AS status_rate
FROM segments
