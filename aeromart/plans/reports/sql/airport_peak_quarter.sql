WITH quarters AS (
    SELECT
        airport_key, airport_name, quarter,
        sum(flight_record_count) AS records,
        sum(delayed_flag + cancelled_flag) AS disrupted
    FROM dw_fact
    JOIN dw_airport USING (airport_key)
    JOIN dw_date USING (date_key)
    WHERE scheduled_service = 'yes' AND quarter IS NOT NULL
    GROUP BY ALL
)
SELECT
    airport_key,
    airport_name,
    (sum(records) OVER airport)::BIGINT AS total_records,
    sum(disrupted) OVER airport / sum(records) OVER airport AS overall_rate,
    quarter AS peak_quarter,
    records::BIGINT AS peak_records,
    disrupted / records AS peak_rate
FROM quarters
WINDOW airport AS (PARTITION BY airport_key)
QUALIFY total_records >= 100 AND row_number() OVER (
    PARTITION BY airport_key ORDER BY records <= 0, disrupted / records DESC, quarter
) = 1
