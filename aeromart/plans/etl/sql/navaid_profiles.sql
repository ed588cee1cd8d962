WITH aids AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY associated_airport, usage_type) AS usage_count,
        CASE power WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 1 ELSE 0 END AS strength
    FROM stage_navaids
    WHERE associated_airport IS NOT NULL
)
SELECT
    associated_airport AS airport_ident,
    'Y' AS has_navaid,
    count(*)::INTEGER AS navaid_count,
    CASE WHEN count(*) >= 4 THEN '4+' WHEN count(*) >= 2 THEN '2-3' ELSE '1' END
        AS navaid_count_bucket,
    CASE
        WHEN count(navaid_type) = 0 THEN 'No Navaid'
        WHEN bool_and(navaid_type IN ('NDB', 'NDB-DME')) THEN 'NDB Family'
        WHEN bool_and(navaid_type IN ('VOR', 'VOR-DME', 'VORTAC', 'TACAN', 'DME')) THEN 'Radio Nav'
        ELSE 'Mixed'
    END AS navaid_type_group,
    first(usage_type ORDER BY usage_count DESC, src_pos) AS dominant_usage_type,
    first(power ORDER BY strength DESC, src_pos) AS max_power
FROM aids
GROUP BY associated_airport
