WITH matches AS (
    SELECT
        a.src_pos IS NOT NULL AS listed,
        a.region_code IN (SELECT region_code FROM stage_regions) AS in_region,
        coalesce(a.country_code, f.airport_country_code)
            IN (SELECT country_code FROM stage_countries) AS in_country,
        a.country_code IS NULL AS own_country,
        a.airport_ident IN (SELECT associated_airport FROM stage_navaids) AS has_profile
    FROM stage_flights AS f
    LEFT JOIN latest_listings AS a ON a.iata_code = f.departure_airport_code
)
SELECT
    (SELECT count(*) FROM raw_flights) AS raw_flight_rows,
    (SELECT count(*) FROM raw_airports) AS raw_airport_rows,
    (SELECT count(*) FROM raw_countries) AS raw_country_rows,
    (SELECT count(*) FROM raw_regions) AS raw_region_rows,
    (SELECT count(*) FROM raw_navaids) AS raw_navaid_rows,
    count(*) AS rows_after_cleaning,
    0::BIGINT AS rows_dropped,
    count(*) FILTER (listed) AS airport_iata_matches,
    count(*) FILTER (NOT listed) AS airport_iata_unmatched,
    count(*) FILTER (in_region) AS region_matches,
    count(*) FILTER (in_country) AS country_matches,
    count(*) FILTER (in_country AND own_country) AS country_fallback_matches,
    count(*) FILTER (has_profile) AS rows_with_navaid_profile,
    (SELECT count(associated_airport) FROM stage_navaids) AS navaids_with_airport,
    (SELECT count(*) - count(associated_airport) FROM stage_navaids) AS navaids_without_airport,
    (SELECT count(*) FROM navaid_profiles) AS airport_profiles_created
FROM matches
