SELECT rank, antecedent, rhs, support_count, antecedent_count, support, confidence, lift
FROM rules_by_population
WHERE population = 'all'
