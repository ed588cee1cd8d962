WITH parts AS (
    SELECT antecedent, rhs, unnest(item_list) AS item
    FROM rules_by_population
    WHERE population = 'all'
), valued AS (
    SELECT *, split_part(item, '=', 1) AS attribute, item[strpos(item, '=') + 1:] AS v FROM parts
)
SELECT
    antecedent,
    rhs,
    string_agg(
        CASE
            WHEN attribute IN ('quarter', 'continent_name') THEN 'in ' || v
            WHEN attribute = 'age_group' THEN 'passengers aged ' || v
            WHEN attribute = 'airport_type' THEN 'at ' || replace(v, '_', ' ') || if(
                regexp_full_match(v, '(small|medium|large)_airport|heliport|seaplane_base'), 's', ''
            )
            WHEN item = 'scheduled_service=yes' THEN 'airports with scheduled service'
            WHEN item = 'scheduled_service=no' THEN 'airports without scheduled service'
            WHEN item = 'navaid_count_bucket=0' THEN 'airports with no recorded navaids'
            WHEN item = 'navaid_count_bucket=1' THEN 'airports with 1 recorded navaid'
            WHEN item = 'navaid_count_bucket=2-3' THEN 'airports with 2 to 3 recorded navaids'
            WHEN item = 'navaid_count_bucket=4+' THEN 'airports with 4 or more recorded navaids'
            ELSE v
        END,
        ', ' ORDER BY item
    ) AS description
FROM valued
GROUP BY antecedent, rhs
