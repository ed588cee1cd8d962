WITH periods AS (
    SELECT *, sum(total_records) OVER (PARTITION BY time_level, year, quarter, month) AS period_sum
    FROM cube_time_status
    WHERE time_level IN ('Month', 'Quarter')
)
SELECT
    time_level, year, quarter, month, month_name, flight_status, total_records AS status_count,
    (total_records * 20000 + period_sum) // nullif(2 * period_sum, 0) / 10000 AS status_rate
FROM periods
