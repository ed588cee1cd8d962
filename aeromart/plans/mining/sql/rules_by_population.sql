-- Ranked rules within all baskets, within the earlier years and within each country.
WITH members AS (
    SELECT 'all' AS population, '' AS country_code, fact_id, flight_status AS rhs FROM basket_facts
    UNION ALL
    SELECT 'earlier years', '', fact_id, flight_status
    FROM basket_facts
    QUALIFY year < max(year) OVER ()
    UNION ALL
    SELECT 'country', country_code, fact_id, flight_status FROM basket_facts
), sized AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY population, country_code) AS basket_count,
        count(*) OVER (PARTITION BY population, country_code, rhs) AS rhs_count
    FROM members
), counts AS (
    SELECT
        population, country_code, basket_count, rhs_count, item_list, antecedent, rhs,
        count(*) AS support_count,
        sum(count(*)) OVER (PARTITION BY population, country_code, item_list)::BIGINT
            AS antecedent_count
    FROM sized
    JOIN basket_subsets USING (fact_id)
    WHERE population <> 'country' OR NOT contains(antecedent, 'continent_name=')
    GROUP BY population, country_code, basket_count, rhs_count, item_list, antecedent, rhs
), metrics AS (
    SELECT
        *,
        support_count / basket_count AS support,
        support_count / antecedent_count AS confidence,
        (support_count / antecedent_count) / (rhs_count / basket_count) AS lift
    FROM counts
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY population, country_code
        ORDER BY lift DESC, confidence DESC, support DESC,
            len(item_list) DESC, item_list DESC, rhs DESC
    )::INTEGER AS rank
FROM metrics
WHERE support >= 0.01 AND confidence >= 0.34
