SELECT
    src_pos,
    nullif(trim(regexp_replace(
        COLUMNS(* EXCLUDE (src_pos, received_at)), '[\s\v\x85\pZ]+', ' ', 'g'
    )), ''),
    received_at
FROM raw_flights
