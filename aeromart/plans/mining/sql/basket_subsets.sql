WITH singles AS (
    SELECT fact_id, unnest(items) AS item FROM basket_facts
), pairs AS (
    SELECT fact_id, [a.item, b.item] AS item_list
    FROM singles AS a JOIN singles AS b USING (fact_id)
    WHERE a.item < b.item
), subsets AS (
    SELECT fact_id, [item] AS item_list FROM singles
    UNION ALL
    SELECT * FROM pairs
    UNION ALL
    SELECT fact_id, list_append(item_list, item)
    FROM pairs JOIN singles USING (fact_id)
    WHERE item_list[2] < item
)
SELECT *, array_to_string(item_list, ' AND ') AS antecedent FROM subsets
