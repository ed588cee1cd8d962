WITH shown AS (
    SELECT geography_level, geography_name
    FROM facts_by_place
    WHERE is_known
    GROUP BY geography_level, geography_name
    QUALIFY geography_level = 'Continent' OR row_number() OVER (
        PARTITION BY geography_level ORDER BY sum(flight_record_count) DESC, geography_name
    ) <= 10
), cells AS (
    SELECT
        geography_level, geography_name, navaid_count_bucket,
        sum(flight_record_count)::BIGINT AS total_records,
        sum(delayed_flag)::BIGINT AS delayed_count,
        sum(cancelled_flag)::BIGINT AS cancelled_count,
        sum(ontime_flag)::BIGINT AS ontime_count
    FROM facts_by_place
    JOIN shown USING (geography_level, geography_name)
    GROUP BY ALL
)
SELECT
    geography_level AS hierarchy_level, geography_name AS hierarchy_name,
    navaid_count_bucket, total_records,
    (delayed_count * 20000 + total_records) // nullif(2 * total_records, 0) / 10000
        AS delayed_rate,
    (cancelled_count * 20000 + total_records) // nullif(2 * total_records, 0) / 10000
        AS cancelled_rate,
    (ontime_count * 20000 + total_records) // nullif(2 * total_records, 0) / 10000
        AS ontime_rate,
    ((delayed_count + cancelled_count) * 20000 + total_records)
        // nullif(2 * total_records, 0) / 10000 AS combined_disruption_rate
FROM cells
