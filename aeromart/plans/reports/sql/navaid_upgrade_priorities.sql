WITH airports AS (
    SELECT
        country_code, airport_key, airport_name, navaid_count_bucket,
        sum(flight_record_count)::BIGINT AS total_records,
        sum(delayed_flag + cancelled_flag)::BIGINT AS disruption_count
    FROM dw_fact
    JOIN dw_airport USING (airport_key)
    GROUP BY ALL
), expected AS (
    SELECT
        *,
        total_records * (sum(disruption_count) OVER () / nullif(sum(total_records) OVER (), 0))
            AS expected_disruptions
    FROM airports
)
SELECT
    country_code,
    row_number() OVER (
        PARTITION BY country_code ORDER BY disruption_count - expected_disruptions DESC, airport_key
    )::INTEGER AS rank,
    * EXCLUDE (country_code)
FROM expected
WHERE navaid_count_bucket IN ('1', '2-3') AND disruption_count > expected_disruptions
QUALIFY rank <= 10
