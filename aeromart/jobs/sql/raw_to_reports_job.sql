WITH new_facts_by_place AS (
    SELECT 'Country' AS geography_level, country_name AS geography_name, f.*
    FROM build_fact_flights AS f
    JOIN build_dim_country USING (country_key)
    WHERE country_name <> 'Unknown Country'
    UNION ALL
    SELECT 'Region', region_name, f.*
    FROM build_fact_flights AS f
    JOIN build_dim_region USING (region_key)
    WHERE region_name <> 'Unknown Region'
), places AS (
    SELECT
        geography_level, geography_name,
        sum(flight_record_count)::BIGINT AS total_records,
        sum(delayed_flag)::BIGINT AS delayed_count,
        sum(cancelled_flag)::BIGINT AS cancelled_count,
        sum(delayed_flag + cancelled_flag)::BIGINT AS combined_disruption_count
    FROM new_facts_by_place
    GROUP BY geography_level, geography_name
    HAVING sum(flight_record_count) >= 100
), rated AS (
    SELECT
        *,
        (delayed_count * 20000 + total_records) // nullif(2 * total_records, 0) / 10000
            AS delayed_rate,
        (cancelled_count * 20000 + total_records) // nullif(2 * total_records, 0) / 10000
            AS cancelled_rate,
        ((delayed_count + cancelled_count) * 20000 + total_records)
            // nullif(2 * total_records, 0) / 10000 AS combined_disruption_rate
    FROM places
)
SELECT
    geography_level,
    row_number() OVER (
        PARTITION BY geography_level ORDER BY combined_disruption_rate DESC, geography_name
    )::INTEGER AS rank,
    * EXCLUDE (geography_level)
FROM rated
QUALIFY rank <= 10
