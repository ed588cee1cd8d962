WITH flagged AS (
    SELECT
        a.src_pos,
        a.airport_ident,
        r.src_pos IS NULL AS region_missing,
        c.src_pos IS NULL AS country_missing,
        coalesce(a.country_code <> r.country_code, false) AS country_conflict,
        list_unique(list_transform(
            [a.continent_code, r.continent_code, c.continent_code],
            lambda code: if(code IN ('NAM', 'OCE', 'SAM'), code[:2], code)
        )) > 1 AS continent_conflict
    FROM stage_airports AS a
    LEFT JOIN latest_regions AS r ON r.region_code = a.region_code
    LEFT JOIN latest_countries AS c ON c.country_code = a.country_code
)
SELECT * FROM flagged
WHERE region_missing OR country_missing OR country_conflict OR continent_conflict
