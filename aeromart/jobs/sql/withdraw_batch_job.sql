-- Builds the star and its cubes twice: with all appended records, and without the earliest batch.
WITH stages (stage) AS (
    VALUES ('before'), ('after')
), arrivals AS (
    SELECT src_pos, date_trunc('month', received_at) AS batch FROM raw_flights
), appended AS MATERIALIZED (
    SELECT
        stage, f.*, r.* EXCLUDE (src_pos),
        day(full_date) AS day_of_month, monthname(full_date) AS month_name
    FROM append_flights_to_warehouse AS f
    JOIN integrate_flight_records AS r USING (src_pos)
    JOIN arrivals USING (src_pos)
    JOIN stages ON stage = 'before' OR batch > (SELECT min(batch) FROM arrivals)
), descriptions AS MATERIALIZED (
    -- A member is its standing row, else the unknown member, else its first appended record.
    SELECT * FROM stages, (
        SELECT 0 AS choice, * FROM dw_date
        UNION ALL BY NAME SELECT 0 AS choice, * FROM dw_country
        UNION ALL BY NAME SELECT 0 AS choice, * FROM dw_region
        UNION ALL BY NAME SELECT 0 AS choice, * FROM dw_airport
        UNION ALL BY NAME SELECT 0 AS choice, * FROM dw_passenger
        UNION ALL BY NAME SELECT 0 AS choice, * FROM dw_flight_status
        UNION ALL BY NAME SELECT 1 AS choice, * FROM build_dim_date WHERE date_key = 0
        UNION ALL BY NAME SELECT 1 AS choice, * FROM build_dim_country WHERE country_key = 0
        UNION ALL BY NAME SELECT 1 AS choice, * FROM build_dim_region WHERE region_key = 0
        UNION ALL BY NAME SELECT 1 AS choice, * FROM build_dim_airport WHERE airport_key = 0
        UNION ALL BY NAME SELECT 1 AS choice, * FROM build_dim_passenger WHERE passenger_key = 0
        UNION ALL BY NAME
        SELECT 1 AS choice, * FROM build_dim_flight_status WHERE flight_status_key = 0
    )
    UNION ALL BY NAME SELECT 2 AS choice, * FROM appended
), dates AS (
    SELECT DISTINCT ON (stage, date_key)
        stage, date_key, full_date, day_of_month, month, month_name, quarter, year
    FROM descriptions WHERE date_key IS NOT NULL ORDER BY choice, src_pos
), countries AS (
    SELECT DISTINCT ON (stage, country_key)
        stage, country_key, country_code, country_name, continent_name
    FROM descriptions WHERE country_key IS NOT NULL ORDER BY choice, src_pos
), regions AS (
    SELECT DISTINCT ON (stage, region_key)
        stage, region_key, region_code, region_name, (country_code, continent_name) AS region_place
    FROM descriptions WHERE region_key IS NOT NULL ORDER BY choice, src_pos
), airports AS (
    SELECT DISTINCT ON (stage, airport_key)
        stage, airport_key, airport_ident, airport_name, departure_airport_code, airport_type,
        municipality, scheduled_service, (region_code, country_code) AS airport_place, has_navaid,
        navaid_count, navaid_count_bucket, navaid_type_group, dominant_usage_type, max_power
    FROM descriptions WHERE airport_key IS NOT NULL ORDER BY choice, src_pos
), passengers AS (
    SELECT DISTINCT ON (stage, passenger_key)
        stage, passenger_key, passenger_id, first_name, last_name, gender, age, age_group,
        nationality
    FROM descriptions WHERE passenger_key IS NOT NULL ORDER BY choice, src_pos
), statuses AS (
    SELECT DISTINCT ON (stage, flight_status_key) stage, flight_status_key, flight_status
    FROM descriptions WHERE flight_status_key IS NOT NULL ORDER BY choice, src_pos
), facts AS (
    SELECT stage, dw_fact.* FROM stages CROSS JOIN dw_fact
    UNION ALL BY NAME
    SELECT
        stage, fact_id, date_key, airport_key, region_key, country_key, passenger_key,
        flight_status_key, flight_record_count, delayed_flag, cancelled_flag, ontime_flag
    FROM appended
), complete AS MATERIALIZED (
    -- Stage and key are joined as one value, or dimensions would be paired by their stage alone.
    SELECT
        f.stage, year, quarter, month, month_name, continent_name, country_name, region_name,
        airport_name, airport_ident, departure_airport_code, navaid_count_bucket, navaid_type_group,
        age_group, gender, flight_status,
        flight_record_count AS n, delayed_flag AS d, cancelled_flag AS c, ontime_flag AS o
    FROM facts AS f
    JOIN dates ON f.stage || f.date_key = dates.stage || dates.date_key
    JOIN countries ON f.stage || f.country_key = countries.stage || countries.country_key
    JOIN regions ON f.stage || f.region_key = regions.stage || regions.region_key
    JOIN airports ON f.stage || f.airport_key = airports.stage || airports.airport_key
    JOIN passengers ON f.stage || f.passenger_key = passengers.stage || passengers.passenger_key
    JOIN statuses ON f.stage || f.flight_status_key = statuses.stage || statuses.flight_status_key
), contents (table_name, stage, row_key, content) AS (
    SELECT 'dim_date', stage, date_key::VARCHAR, row(*COLUMNS(* EXCLUDE stage))::VARCHAR FROM dates
    UNION ALL
    SELECT 'dim_country', stage, country_key, row(*COLUMNS(* EXCLUDE stage))::VARCHAR FROM countries
    UNION ALL
    SELECT 'dim_region', stage, region_key, row(*COLUMNS(* EXCLUDE stage))::VARCHAR FROM regions
    UNION ALL
    SELECT 'dim_airport', stage, airport_key, row(*COLUMNS(* EXCLUDE stage))::VARCHAR FROM airports
    UNION ALL
    SELECT 'dim_passenger', stage, passenger_key, row(*COLUMNS(* EXCLUDE stage))::VARCHAR
    FROM passengers
    UNION ALL
    SELECT 'dim_flight_status', stage, flight_status_key, flight_status FROM statuses
    UNION ALL
    SELECT 'fact_passenger_flight', stage, fact_id, row(*COLUMNS(* EXCLUDE stage))::VARCHAR
    FROM facts
    UNION ALL
    SELECT
        'cube_time_status', stage,
        row(grouping(year, quarter, month), year, quarter, month, flight_status)::VARCHAR,
        row(sum(n), sum(d), sum(c), sum(o), if(grouping(month) = 0, min(month_name), NULL))::VARCHAR
    FROM complete
    GROUP BY stage, flight_status, ROLLUP (year, quarter, month)
    UNION ALL
    SELECT
        'cube_geo_status', stage,
        row(
            grouping(continent_name, country_name, region_name, airport_name),
            continent_name, country_name, region_name, airport_name, airport_ident, flight_status
        )::VARCHAR,
        row(
            sum(n), sum(d), sum(c), sum(o),
            if(grouping(airport_name) = 0, min(departure_airport_code), NULL)
        )::VARCHAR
    FROM complete
    GROUP BY
        stage, flight_status,
        ROLLUP (continent_name, country_name, region_name, (airport_name, airport_ident))
    UNION ALL
    SELECT
        'cube_navaid_geo_status', stage,
        row(
            grouping(continent_name, country_name, region_name, airport_name),
            continent_name, country_name, region_name, airport_name,
            navaid_count_bucket, navaid_type_group, flight_status
        )::VARCHAR,
        row(sum(n), sum(d), sum(c), sum(o))::VARCHAR
    FROM complete
    GROUP BY
        stage, navaid_count_bucket, navaid_type_group, flight_status,
        ROLLUP (continent_name, country_name, region_name, airport_name)
    UNION ALL
    SELECT
        'cube_passenger_status', stage,
        row(
            grouping(quarter, continent_name, age_group, gender),
            quarter, continent_name, age_group, gender, flight_status
        )::VARCHAR,
        row(sum(n), sum(d), sum(c), sum(o))::VARCHAR
    FROM complete
    GROUP BY stage, flight_status, CUBE (quarter, continent_name, age_group, gender)
), compared AS (
    SELECT
        table_name,
        min(content) FILTER (stage = 'before') AS earlier,
        min(content) FILTER (stage = 'after') AS later
    FROM contents
    GROUP BY table_name, row_key
), names (table_name) AS (
    SELECT unnest([
        'dim_date', 'dim_country', 'dim_region', 'dim_airport', 'dim_passenger',
        'dim_flight_status', 'fact_passenger_flight',
        'cube_time_status', 'cube_geo_status', 'cube_navaid_geo_status', 'cube_passenger_status'
    ])
)
SELECT
    table_name, count(earlier) AS rows_before, count(later) AS rows_after,
    count(earlier) FILTER (later IS NULL) AS rows_removed,
    count(later) FILTER (earlier IS NULL) AS rows_added,
    count(*) FILTER (earlier <> later) AS rows_changed
FROM names
LEFT JOIN compared USING (table_name)
GROUP BY table_name
