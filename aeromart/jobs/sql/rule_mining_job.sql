WITH baskets AS (
    SELECT
        src_pos AS fact_id,
        flight_status AS rhs,
        count(*) OVER () AS basket_count,
        count(*) OVER (PARTITION BY flight_status) AS rhs_count,
        list_sort(list_filter(
            [
                concat('quarter=', quarter),
                'navaid_count_bucket=' || navaid_count_bucket,
                if(lower(continent_name) = 'unknown', NULL, 'continent_name=' || continent_name),
                if(lower(airport_type) = 'unknown', NULL, 'airport_type=' || airport_type),
                if(lower(scheduled_service) = 'unknown', NULL,
                    'scheduled_service=' || scheduled_service),
                if(lower(age_group) = 'unknown', NULL, 'age_group=' || age_group)
            ],
            lambda item: item IS NOT NULL
        )) AS items
    FROM integrate_flight_records
), singles AS (
    SELECT fact_id, unnest(items) AS item FROM baskets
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
), counts AS (
    SELECT
        item_list, rhs, basket_count, rhs_count, count(*) AS support_count,
        sum(count(*)) OVER (PARTITION BY item_list)::BIGINT AS antecedent_count
    FROM subsets
    JOIN baskets USING (fact_id)
    GROUP BY item_list, rhs, basket_count, rhs_count
), metrics AS (
    SELECT
        *,
        support_count / basket_count AS support,
        support_count / antecedent_count AS confidence,
        (support_count / antecedent_count) / (rhs_count / basket_count) AS lift
    FROM counts
), ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY lift DESC, confidence DESC, support DESC,
            len(item_list) DESC, item_list DESC, rhs DESC
    ) AS place
    FROM metrics
    WHERE support >= 0.01 AND confidence >= 0.34
), echoes AS (
    SELECT r.place, simpler.place AS simpler_place
    FROM ranked AS r
    JOIN ranked AS simpler
        ON simpler.rhs = r.rhs AND simpler.place < r.place
        AND list_has_all(r.item_list, simpler.item_list)
        AND abs(simpler.lift - r.lift) < 0.01 AND abs(simpler.confidence - r.confidence) < 0.01
), blocked AS (
    -- A simpler rule has at most two items, so it is kept exactly if it echoes no other.
    SELECT place FROM echoes WHERE simpler_place NOT IN (SELECT place FROM echoes)
)
SELECT
    row_number() OVER (ORDER BY place)::INTEGER AS rank,
    array_to_string(item_list, ' AND ') AS antecedent,
    rhs, support_count, antecedent_count, support, confidence, lift
FROM ranked
ANTI JOIN blocked USING (place)
QUALIFY rank <= 5
