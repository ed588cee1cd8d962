WITH cells AS (
    SELECT
        CASE grouping(continent_name, country_name, region_name, airport_name)
            WHEN 0 THEN 'Airport' WHEN 1 THEN 'Region' WHEN 3 THEN 'Country'
            WHEN 7 THEN 'Continent' WHEN 15 THEN 'All Geography'
        END AS geography_level,
        continent_name, country_name, region_name, airport_name, airport_ident,
        min(departure_airport_code) AS departure_airport_code, flight_status,
        sum(flight_record_count)::BIGINT AS total_records,
        sum(delayed_flag)::BIGINT AS delayed_count,
        sum(cancelled_flag)::BIGINT AS cancelled_count,
        sum(ontime_flag)::BIGINT AS ontime_count
    FROM analysis_base
    GROUP BY
        flight_status,
        ROLLUP (continent_name, country_name, region_name, (airport_name, airport_ident))
)
SELECT
    * REPLACE (
        if(geography_level = 'Airport', departure_airport_code, NULL) AS departure_airport_code
    ),
    (delayed_count * 20000 + total_records) // nullif(2 * total_records, 0) / 10000
        AS delayed_rate,
    (cancelled_count * 20000 + total_records) // nullif(2 * total_records, 0) / 10000
        AS cancelled_rate,
    (ontime_count * 20000 + total_records) // nullif(2 * total_records, 0) / 10000
        AS ontime_rate
FROM cells
