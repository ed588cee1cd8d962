SELECT
    'fact_passenger_flight' AS table_name,
    (SELECT count(*) FROM dw_fact) AS rows_offered,
    count(*) AS rows_loaded,
    (SELECT count(*) FROM dw_fact) - count(*) AS rows_rejected
FROM analysis_base
UNION ALL SELECT 'dim_date', count(*), count(*), 0 FROM dw_date
UNION ALL SELECT 'dim_country', count(*), count(*), 0 FROM dw_country
UNION ALL SELECT 'dim_region', count(*), count(*), 0 FROM dw_region
UNION ALL SELECT 'dim_airport', count(*), count(*), 0 FROM dw_airport
UNION ALL SELECT 'dim_passenger', count(*), count(*), 0 FROM dw_passenger
UNION ALL SELECT 'dim_flight_status', count(*), count(*), 0 FROM dw_flight_status
