WITH places AS (
    SELECT
        geography_level, continent_name, country_name, region_name, airport_name, airport_ident,
        sum(total_records)::BIGINT AS total_records,
        sum(delayed_count + cancelled_count) AS disrupted
    FROM cube_geo_status
    WHERE geography_level <> 'All Geography'
    GROUP BY ALL
)
SELECT
    * EXCLUDE (disrupted),
    total_records / nullif(sum(total_records) OVER siblings, 0) AS share_of_parent,
    disrupted / nullif(total_records, 0) AS disruption_rate,
    sum(disrupted) OVER siblings / nullif(sum(total_records) OVER siblings, 0)
        AS parent_disruption_rate,
    rank() OVER (siblings ORDER BY total_records DESC)::INTEGER AS traffic_rank
FROM places
WINDOW siblings AS (
    PARTITION BY
        if(country_name IS NULL, NULL, continent_name),
        if(region_name IS NULL, NULL, country_name),
        if(airport_name IS NULL, NULL, region_name)
)
