WITH flights AS (
    SELECT
        continent_name, navaid_count_bucket,
        (country_key, airport_type, scheduled_service, quarter)::VARCHAR AS stratum,
        (delayed_flag = 1 OR cancelled_flag = 1)::INTEGER AS disrupted
    FROM dw_fact
    JOIN dw_date USING (date_key)
    JOIN dw_country USING (country_key)
    JOIN dw_airport USING (airport_key)
    WHERE airport_ident <> 'UNKNOWN'
), strata AS (
    SELECT geography_level, place, stratum, navaid_count_bucket, count(*) AS n, sum(disrupted) AS d
    FROM (
        SELECT 'Continent' AS geography_level, continent_name AS place, * FROM flights
        UNION ALL
        SELECT 'All Geography', '', * FROM flights
    )
    GROUP BY ALL
), bare AS (
    SELECT geography_level, place, stratum, n AS n0, d AS d0
    FROM strata
    WHERE navaid_count_bucket = '0'
)
SELECT
    geography_level, if(geography_level = 'Continent', place, NULL) AS continent_name,
    navaid_count_bucket,
    sum(n)::BIGINT AS flights,
    coalesce(sum(n) FILTER (n0 > 0), 0)::BIGINT AS compared_flights,
    sum(d) / sum(n) / nullif(any_value(bare_risk), 0) AS crude_ratio,
    sum(d * n0 / (n + n0)) / nullif(sum(d0 * n / (n + n0)), 0) AS adjusted_ratio
FROM strata
LEFT JOIN bare USING (geography_level, place, stratum)
LEFT JOIN (SELECT geography_level, place, sum(d0) / sum(n0) AS bare_risk FROM bare GROUP BY ALL)
    USING (geography_level, place)
WHERE navaid_count_bucket <> '0'
GROUP BY geography_level, place, navaid_count_bucket
