WITH counts AS (
    SELECT
        antecedent, rhs, year,
        count(*) FILTER (list_has_all(items, item_list) AND flight_status = rhs) AS support_count,
        count(*) FILTER (list_has_all(items, item_list)) AS antecedent_count,
        count(*) FILTER (flight_status = rhs) AS year_rhs_count,
        count(*) AS year_count
    FROM rules_by_population
    JOIN basket_facts ON full_date IS NOT NULL
    WHERE population = 'all'
    GROUP BY antecedent, rhs, year
)
SELECT
    antecedent, rhs, year, support_count, antecedent_count,
    support_count / nullif(antecedent_count, 0) AS confidence,
    confidence / nullif(year_rhs_count / year_count, 0) AS lift,
    support_count / year_count >= 0.01 AND confidence >= 0.34 AS holds
FROM counts
