WITH unmatched AS (
    SELECT
        src_pos, upper(arrival_airport) AS code, airport_name,
        count(airport_name) OVER (PARTITION BY upper(arrival_airport), airport_name) AS name_rows
    FROM tidy_flights
    ANTI JOIN stage_airports ON iata_code = upper(arrival_airport)
), codes AS (
    SELECT
        code AS departure_airport_code,
        count(*) AS flight_rows,
        count(DISTINCT airport_name) AS name_count,
        first(airport_name ORDER BY name_rows DESC, src_pos) AS top_name
    FROM unmatched
    GROUP BY code
)
SELECT
    *,
    (
        SELECT if(count(DISTINCT airport_ident) = 1, min(airport_ident), NULL)
        FROM stage_airports
        WHERE lower(airport_name_ref) = lower(top_name)
    ) AS suggested_ident
FROM codes
