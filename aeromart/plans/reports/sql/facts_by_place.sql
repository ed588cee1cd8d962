SELECT
    'Continent' AS geography_level, continent_name AS geography_name,
    continent_name <> 'Unknown' AS is_known, *
FROM analysis_base
UNION ALL
SELECT 'Country', country_name, country_name <> 'Unknown Country', * FROM analysis_base
UNION ALL
SELECT 'Region', region_name, region_name <> 'Unknown Region', * FROM analysis_base
UNION ALL
SELECT 'Airport', airport_name, airport_name <> 'Unknown Airport', * FROM analysis_base
