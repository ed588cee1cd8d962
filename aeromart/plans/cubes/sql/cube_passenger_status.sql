WITH cells AS (
    SELECT
        grouping(quarter, continent_name, age_group, gender)::INTEGER AS "grouping_id",
        quarter, continent_name, age_group, gender, flight_status,
        sum(flight_record_count)::BIGINT AS total_records,
        sum(delayed_flag)::BIGINT AS delayed_count,
        sum(cancelled_flag)::BIGINT AS cancelled_count,
        sum(ontime_flag)::BIGINT AS ontime_count
    FROM analysis_base
    GROUP BY flight_status, CUBE (quarter, continent_name, age_group, gender)
)
SELECT
    *,
    (delayed_count * 20000 + total_records) // nullif(2 * total_records, 0) / 10000
        AS delayed_rate,
    (cancelled_count * 20000 + total_records) // nullif(2 * total_records, 0) / 10000
        AS cancelled_rate,
    (ontime_count * 20000 + total_records) // nullif(2 * total_records, 0) / 10000
        AS ontime_rate
FROM cells
