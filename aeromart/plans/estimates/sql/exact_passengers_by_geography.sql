SELECT
    CASE grouping(continent_name, country_key, region_key, airport_key)
        WHEN 0 THEN 'Airport' WHEN 1 THEN 'Region' WHEN 3 THEN 'Country'
        WHEN 7 THEN 'Continent' WHEN 15 THEN 'All Geography'
    END AS geography_level,
    continent_name, country_key, region_key, airport_key,
    sum(flight_record_count)::BIGINT AS total_records,
    count(DISTINCT passenger_key) AS passengers
FROM dw_fact
JOIN dw_country USING (country_key)
GROUP BY ROLLUP (continent_name, country_key, region_key, airport_key)
HAVING count(*) > 0
