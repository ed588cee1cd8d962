WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT DISTINCT airport_ident, iata_code
    FROM stage_airports
    WHERE airport_ident IS NOT NULL AND iata_code IS NOT NULL
), reached (origin, ident) AS (
    SELECT airport_ident, airport_ident FROM pairs
    UNION
    SELECT origin, other.airport_ident
    FROM reached
    JOIN pairs AS own ON own.airport_ident = ident
    JOIN pairs AS other ON other.iata_code = own.iata_code
), tangles AS (
    SELECT
        origin, min(ident) AS group_ident, count(DISTINCT ident) AS ident_count,
        unnest(list(DISTINCT iata_code)) AS code
    FROM reached
    JOIN pairs ON airport_ident = ident
    GROUP BY origin
)
SELECT
    origin AS airport_ident, group_ident, ident_count,
    count(DISTINCT code) AS code_count, count(src_pos) AS group_flight_rows
FROM tangles
LEFT JOIN tidy_flights ON upper(arrival_airport) = code
GROUP BY origin, group_ident, ident_count
