WITH cells AS (
    SELECT 'cube_time_status' AS cube_name, time_level AS cube_level, * FROM cube_time_status
    UNION ALL BY NAME
    SELECT 'cube_geo_status' AS cube_name, geography_level AS cube_level, * FROM cube_geo_status
    UNION ALL BY NAME
    SELECT 'cube_navaid_geo_status' AS cube_name, geography_level AS cube_level, *
    FROM cube_navaid_geo_status
    UNION ALL BY NAME
    SELECT 'cube_passenger_status' AS cube_name, "grouping_id"::VARCHAR AS cube_level, *
    FROM cube_passenger_status
)
SELECT
    cube_name, cube_level, count(*) AS cell_count,
    sum(total_records)::BIGINT AS total_records,
    sum(delayed_count)::BIGINT AS delayed_count,
    sum(cancelled_count)::BIGINT AS cancelled_count,
    sum(ontime_count)::BIGINT AS ontime_count
FROM cells
GROUP BY cube_name, cube_level
