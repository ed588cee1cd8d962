SELECT 'staging' AS layer, 'stg_airline' AS table_name, count(*) AS row_count FROM stage_flights
UNION ALL SELECT 'staging', 'stg_airports', count(*) FROM stage_airports
UNION ALL SELECT 'staging', 'stg_countries', count(*) FROM stage_countries
UNION ALL SELECT 'staging', 'stg_regions', count(*) FROM stage_regions
UNION ALL SELECT 'staging', 'stg_navaids', count(*) FROM stage_navaids
UNION ALL SELECT 'staging', 'stg_navaid_profile_by_airport', count(*) FROM navaid_profiles
UNION ALL SELECT 'staging', 'cleaned_flight_records', count(*) FROM integrate_flight_records
UNION ALL SELECT 'warehouse', 'dim_date', count(*) FROM build_dim_date
UNION ALL SELECT 'warehouse', 'dim_country', count(*) FROM build_dim_country
UNION ALL SELECT 'warehouse', 'dim_region', count(*) FROM build_dim_region
UNION ALL SELECT 'warehouse', 'dim_airport', count(*) FROM build_dim_airport
UNION ALL SELECT 'warehouse', 'dim_passenger', count(*) FROM build_dim_passenger
UNION ALL SELECT 'warehouse', 'dim_flight_status', count(*) FROM build_dim_flight_status
UNION ALL SELECT 'warehouse', 'fact_passenger_flight', count(*) FROM build_fact_flights
