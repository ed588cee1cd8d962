-- Each table gets one padding row without a position, so that an empty table keeps its columns.
WITH cells AS (
    SELECT 'raw_flights' AS table_name, src_pos, column_name, raw
    FROM (SELECT * FROM raw_flights UNION ALL BY NAME SELECT NULL::BIGINT AS src_pos)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (src_pos, received_at))))
    UNION ALL
    SELECT 'raw_airports' AS table_name, src_pos, column_name, raw
    FROM (SELECT * FROM raw_airports UNION ALL BY NAME SELECT NULL::BIGINT AS src_pos)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (src_pos))))
    UNION ALL
    SELECT 'raw_countries' AS table_name, src_pos, column_name, raw
    FROM (SELECT * FROM raw_countries UNION ALL BY NAME SELECT NULL::BIGINT AS src_pos)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (src_pos))))
    UNION ALL
    SELECT 'raw_regions' AS table_name, src_pos, column_name, raw
    FROM (SELECT * FROM raw_regions UNION ALL BY NAME SELECT NULL::BIGINT AS src_pos)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (src_pos))))
    UNION ALL
    SELECT 'raw_navaids' AS table_name, src_pos, column_name, raw
    FROM (SELECT * FROM raw_navaids UNION ALL BY NAME SELECT NULL::BIGINT AS src_pos)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (src_pos))))
), tidied AS (
    SELECT *, nullif(trim(regexp_replace(raw, '[\s\v\x85\pZ]+', ' ', 'g')), '') AS value FROM cells
)
SELECT
    table_name,
    column_name,
    count(src_pos) AS row_count,
    count(src_pos) - count(value) AS blank_count,
    count(*) FILTER (value <> raw) AS untidy_count,
    count(DISTINCT value) AS distinct_values,
    coalesce(max(length(value)), 0)::INTEGER AS max_length
FROM tidied
GROUP BY table_name, column_name
