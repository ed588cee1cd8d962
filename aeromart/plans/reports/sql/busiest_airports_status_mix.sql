WITH busiest AS (
    SELECT
        row_number() OVER (
            ORDER BY sum(flight_record_count) DESC, airport_ident, airport_name
        )::INTEGER AS rank,
        airport_ident, airport_name, sum(flight_record_count)::BIGINT AS total_records
    FROM analysis_base
    WHERE airport_name <> 'Unknown Airport'
    GROUP BY airport_ident, airport_name
    QUALIFY rank <= 10
), statuses AS (
    SELECT
        busiest.*,
        flight_status,
        coalesce(list_position(['On Time', 'Delayed', 'Cancelled'], flight_status), 4)
            AS status_order,
        sum(flight_record_count)::BIGINT AS status_count
    FROM busiest
    JOIN analysis_base USING (airport_ident, airport_name)
    GROUP BY ALL
)
SELECT
    *,
    (status_count * 20000 + total_records) // nullif(2 * total_records, 0) / 10000 AS status_rate
FROM statuses
