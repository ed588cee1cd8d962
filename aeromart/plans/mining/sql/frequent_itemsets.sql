-- Grows each frequent set by one greater item at a time, intersecting the sets of baskets.
WITH RECURSIVE wide AS (
    SELECT
        row_number() OVER (ORDER BY fact_id) AS basket,
        items || [
            'gender=' || gender, 'navaid_type_group=' || navaid_type_group,
            'dominant_usage_type=' || dominant_usage_type, 'max_power=' || max_power,
            'flight_status=' || flight_status
        ] AS items
    FROM basket_facts
), singles AS MATERIALIZED (
    SELECT
        item,
        count(*) AS basket_count,
        string_agg(if(list_contains(items, item), '1', '0'), '' ORDER BY basket)::BIT AS holders
    FROM (SELECT DISTINCT unnest(items) AS item FROM wide), wide
    GROUP BY item
), grown (item_list, holders, basket_count) AS (
    SELECT [item], holders, basket_count FROM singles
    WHERE bit_count(holders) / basket_count >= 0.01
    UNION ALL
    SELECT g.item_list || [s.item], g.holders & s.holders, g.basket_count
    FROM grown AS g
    JOIN singles AS s ON s.item > g.item_list[-1]
    WHERE bit_count(g.holders & s.holders) / g.basket_count >= 0.01
), counted AS MATERIALIZED (
    SELECT item_list, bit_count(holders)::BIGINT AS support_count, basket_count FROM grown
)
SELECT
    array_to_string(item_list, ' AND ') AS itemset,
    len(item_list)::INTEGER AS item_count,
    support_count,
    support_count / basket_count AS support,
    NOT EXISTS (
        SELECT 1 FROM counted AS larger
        WHERE larger.support_count = counted.support_count
            AND len(larger.item_list) > len(counted.item_list)
            AND list_has_all(larger.item_list, counted.item_list)
    ) AS closed
FROM counted
