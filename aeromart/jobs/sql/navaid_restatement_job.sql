WITH coverage AS (
    SELECT
        continent_name, country_name, region_name, airport_name,
        navaid_count_bucket, navaid_type_group, flight_status,
        flight_record_count AS records_before, 0 AS records_after
    FROM analysis_base
    UNION ALL
    SELECT
        continent_name, country_name, region_name, airport_name,
        if(airport_ident = 'UNKNOWN', f.navaid_count_bucket, coalesce(p.navaid_count_bucket, '0')),
        if(
            airport_ident = 'UNKNOWN',
            f.navaid_type_group,
            coalesce(p.navaid_type_group, 'No Navaid')
        ),
        flight_status, 0, flight_record_count
    FROM analysis_base AS f
    LEFT JOIN navaid_profiles AS p USING (airport_ident)
)
SELECT
    CASE grouping(continent_name, country_name, region_name, airport_name)
        WHEN 0 THEN 'Airport' WHEN 1 THEN 'Region' WHEN 3 THEN 'Country'
        WHEN 7 THEN 'Continent' WHEN 15 THEN 'All Geography'
    END AS geography_level,
    continent_name, country_name, region_name, airport_name,
    navaid_count_bucket, navaid_type_group, flight_status,
    sum(records_before)::BIGINT AS records_before,
    sum(records_after)::BIGINT AS records_after
FROM coverage
GROUP BY
    navaid_count_bucket, navaid_type_group, flight_status,
    ROLLUP (continent_name, country_name, region_name, airport_name)
