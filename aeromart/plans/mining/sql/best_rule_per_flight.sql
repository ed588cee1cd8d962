SELECT
    fact_id, flight_status, count(rank)::INTEGER AS covering_rules, min(rank) AS best_rank,
    arg_min(rhs, rank) AS best_rhs, arg_min(rhs, rank) = flight_status AS confirmed
FROM basket_facts
LEFT JOIN (SELECT * FROM rules_by_population WHERE population = 'all')
    ON list_has_all(items, item_list)
GROUP BY fact_id, flight_status
