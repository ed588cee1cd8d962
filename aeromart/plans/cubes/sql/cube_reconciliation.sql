WITH levels AS (
    SELECT cube_name, unnest(labels) AS cube_level
    FROM (
        VALUES
            ('cube_time_status', ['Month', 'Quarter', 'Year', 'All Time']),
            ('cube_geo_status', ['Airport', 'Region', 'Country', 'Continent', 'All Geography']),
            ('cube_navaid_geo_status',
                ['Airport', 'Region', 'Country', 'Continent', 'All Geography']),
            ('cube_passenger_status', range(16)::VARCHAR[])
    ) AS cubes (cube_name, labels)
), base AS (
    SELECT
        sum(flight_record_count) AS records,
        [sum(flight_record_count), sum(delayed_flag), sum(cancelled_flag), sum(ontime_flag)] AS sums
    FROM analysis_base
)
SELECT
    cube_name,
    cube_level,
    coalesce(total_records, 0) AS cube_records,
    (SELECT coalesce(records, 0)::BIGINT FROM base) AS base_records,
    (SELECT coalesce(sum(flight_record_count), 0)::BIGINT FROM dw_fact) AS fact_records,
    coalesce(total_records - delayed_count - cancelled_count - ontime_count, 0)
        AS unflagged_records,
    [total_records, delayed_count, cancelled_count, ontime_count]
        IS NOT DISTINCT FROM (SELECT sums::BIGINT[] FROM base) AS consistent
FROM levels
LEFT JOIN cube_level_totals USING (cube_name, cube_level)
