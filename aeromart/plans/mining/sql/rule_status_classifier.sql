WITH dated AS (
    SELECT *, year = max(year) OVER () AS is_tested FROM basket_facts
), commonest AS (
    SELECT flight_status FROM dated WHERE NOT is_tested
    GROUP BY flight_status ORDER BY count(*) DESC, flight_status LIMIT 1
), predictions AS (
    SELECT fact_id, flight_status, arg_min(rhs, rank) AS best_rhs
    FROM dated
    LEFT JOIN (SELECT * FROM rules_by_population WHERE population = 'earlier years')
        ON list_has_all(items, item_list)
    WHERE is_tested
    GROUP BY fact_id, flight_status
)
SELECT
    flight_status AS actual_status,
    coalesce(best_rhs, (SELECT flight_status FROM commonest), 'Unknown') AS predicted_status,
    best_rhs IS NOT NULL AS by_rule,
    count(*) AS flights
FROM predictions
GROUP BY 1, 2, 3
