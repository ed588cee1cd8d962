WITH harmful AS (
    SELECT *
    FROM rules_by_population
    SEMI JOIN (SELECT rank FROM prune_redundant_rules WHERE kept) USING (rank)
    WHERE population = 'all' AND rhs IN ('Delayed', 'Cancelled') AND lift > 1
), traced AS (
    SELECT
        antecedent, rhs, airport_key, airport_name, dw_airport.country_code,
        support_count, rhs_count, basket_count,
        count(*) AS covered_flights, count(*) FILTER (flight_status = rhs) AS status_flights
    FROM basket_facts
    JOIN dw_fact USING (fact_id)
    JOIN dw_airport USING (airport_key)
    JOIN harmful ON list_has_all(items, item_list)
    WHERE dw_airport.scheduled_service = 'yes'
    GROUP BY ALL
)
SELECT
    antecedent, rhs,
    row_number() OVER (
        PARTITION BY antecedent, rhs
        ORDER BY status_flights * basket_count - covered_flights * rhs_count DESC, airport_key
    )::INTEGER AS rank,
    airport_key, airport_name, country_code, covered_flights, status_flights,
    covered_flights * (rhs_count / basket_count) AS expected_flights,
    status_flights / support_count AS share_of_rule
FROM traced
WHERE status_flights * basket_count > covered_flights * rhs_count
QUALIFY rank <= 10
