SELECT
    src_pos,
    nullif(trim(regexp_replace(COLUMNS(* EXCLUDE (src_pos)), '[\s\v\x85\pZ]+', ' ', 'g')), '')
FROM raw_airports
