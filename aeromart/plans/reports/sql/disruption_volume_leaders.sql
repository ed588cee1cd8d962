WITH places AS (
    SELECT
        geography_level, geography_name,
        sum(flight_record_count)::BIGINT AS total_records,
        sum(delayed_flag + cancelled_flag)::BIGINT AS disrupted,
        (SELECT nullif(sum(delayed_flag + cancelled_flag), 0) FROM analysis_base) AS all_disrupted
    FROM facts_by_place
    WHERE is_known AND geography_level IN ('Country', 'Region')
    GROUP BY geography_level, geography_name
)
SELECT
    geography_level, (row_number() OVER by_volume)::INTEGER AS rank, geography_name, total_records,
    disrupted AS combined_disruption_count,
    disrupted / all_disrupted AS disruption_share,
    sum(disrupted) OVER by_volume / all_disrupted AS cumulative_share
FROM places
WINDOW by_volume AS (PARTITION BY geography_level ORDER BY disrupted DESC, geography_name)
QUALIFY rank <= 10
