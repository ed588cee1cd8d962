WITH segments AS (
    SELECT
        "grouping_id" AS open_columns, flight_status, quarter, continent_name, age_group, gender,
        sum(total_records) OVER (
            PARTITION BY "grouping_id", quarter, continent_name, age_group, gender
        )::BIGINT AS total_records,
        total_records AS status_count
    FROM cube_passenger_status
), overall AS (
    SELECT flight_status, status_count / nullif(total_records, 0) AS share
    FROM segments
    WHERE open_columns = 15
)
SELECT
    flight_status,
    row_number() OVER (
        PARTITION BY flight_status
        ORDER BY
            status_count / total_records DESC, total_records DESC,
            quarter, continent_name, age_group, gender
    )::INTEGER AS rank,
    quarter, continent_name, age_group, gender, total_records, status_count,
    status_count / total_records AS status_rate,
    status_count / total_records / nullif(share, 0) AS lift
FROM segments
JOIN overall USING (flight_status)
WHERE open_columns < 15 AND total_records >= 100 AND status_count > 0
    AND flight_status IN ('On Time', 'Delayed', 'Cancelled')
    AND (open_columns & 8 > 0 OR quarter <> 'Unknown')
    AND (open_columns & 4 > 0 OR continent_name <> 'Unknown')
    AND (open_columns & 2 > 0 OR age_group <> 'Unknown')
    AND (open_columns & 1 > 0 OR gender <> 'Unknown')
QUALIFY rank <= 10
