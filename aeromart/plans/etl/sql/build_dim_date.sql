SELECT
    row_number() OVER (ORDER BY min(src_pos)) AS date_key,
    full_date, day_of_month, month, month_name, quarter, year
FROM parse_departure_dates
WHERE full_date IS NOT NULL
GROUP BY full_date, day_of_month, month, month_name, quarter, year
UNION ALL
SELECT 0, NULL, 0, 0, 'Unknown', NULL, 0
