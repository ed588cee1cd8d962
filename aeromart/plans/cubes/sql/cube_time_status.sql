-- Rates are rounded half up in integer arithmetic, here and in the other statements.
WITH cells AS (
    SELECT
        CASE grouping(year, quarter, month)
            WHEN 0 THEN 'Month' WHEN 1 THEN 'Quarter' WHEN 3 THEN 'Year' WHEN 7 THEN 'All Time'
        END AS time_level,
        year, quarter, month, min(month_name) AS month_name, flight_status,
        sum(flight_record_count)::BIGINT AS total_records,
        sum(delayed_flag)::BIGINT AS delayed_count,
        sum(cancelled_flag)::BIGINT AS cancelled_count,
        sum(ontime_flag)::BIGINT AS ontime_count
    FROM analysis_base
    GROUP BY flight_status, ROLLUP (year, quarter, month)
)
SELECT
    * REPLACE (if(time_level = 'Month', month_name, NULL) AS month_name),
    (delayed_count * 20000 + total_records) // nullif(2 * total_records, 0) / 10000
        AS delayed_rate,
    (cancelled_count * 20000 + total_records) // nullif(2 * total_records, 0) / 10000
        AS cancelled_rate,
    (ontime_count * 20000 + total_records) // nullif(2 * total_records, 0) / 10000
        AS ontime_rate
FROM cells
