WITH months AS (
    SELECT
        country_code,
        date_trunc('month', full_date)::DATE AS month_start,
        sum(flight_record_count)::BIGINT AS total_records,
        sum(delayed_flag) / nullif(sum(flight_record_count), 0) AS delayed_rate,
        sum(cancelled_flag) / nullif(sum(flight_record_count), 0) AS cancelled_rate
    FROM dw_fact
    JOIN dw_date USING (date_key)
    JOIN dw_country USING (country_key)
    WHERE full_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    later.*,
    later.delayed_rate - earlier.delayed_rate AS delayed_rate_change,
    later.cancelled_rate - earlier.cancelled_rate AS cancelled_rate_change
FROM months AS later
LEFT JOIN months AS earlier
    ON earlier.country_code = later.country_code
    AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
