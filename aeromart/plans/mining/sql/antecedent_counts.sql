SELECT
    antecedent, len(item_list)::INTEGER AS item_count, flight_status AS rhs,
    count(*) AS support_count,
    sum(count(*)) OVER (PARTITION BY item_list)::BIGINT AS antecedent_count
FROM basket_subsets
JOIN basket_facts USING (fact_id)
GROUP BY antecedent, item_list, flight_status
