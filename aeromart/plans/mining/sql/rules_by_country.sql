SELECT
    country_code, rank, antecedent, rhs, support_count, antecedent_count, support, confidence, lift
FROM rules_by_population
WHERE population = 'country' AND country_code <> 'UNKNOWN' AND basket_count >= 100 AND rank <= 5
