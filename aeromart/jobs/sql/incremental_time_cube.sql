-- One cube over the standing facts and the new records together.
WITH everything AS (
    SELECT
        year, quarter, month, flight_status,
        flight_record_count, delayed_flag, cancelled_flag, ontime_flag
    FROM analysis_base
    UNION ALL
    SELECT
        coalesce(year, 0), quarter, coalesce(month, 0), flight_status,
        1, delayed_flag, cancelled_flag, ontime_flag
    FROM parse_departure_dates
    JOIN conform_status_gender USING (src_pos)
), cells AS (
    SELECT
        CASE grouping(year, quarter, month)
            WHEN 0 THEN 'Month' WHEN 1 THEN 'Quarter' WHEN 3 THEN 'Year' WHEN 7 THEN 'All Time'
        END AS time_level,
        year, quarter, month, flight_status,
        sum(flight_record_count)::BIGINT AS total_records,
        sum(delayed_flag)::BIGINT AS delayed_count,
        sum(cancelled_flag)::BIGINT AS cancelled_count,
        sum(ontime_flag)::BIGINT AS ontime_count
    FROM everything
    GROUP BY flight_status, ROLLUP (year, quarter, month)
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
