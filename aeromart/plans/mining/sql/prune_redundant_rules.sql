-- Walks through the rules in rank order, carrying the ranks kept so far.
WITH RECURSIVE ranked AS (
    SELECT * FROM rules_by_population WHERE population = 'all'
), rivals AS MATERIALIZED (
    SELECT r.rank, r.antecedent, r.rhs, list(simpler.rank) AS simpler_ranks
    FROM ranked AS r
    LEFT JOIN ranked AS simpler
        ON simpler.rhs = r.rhs AND list_has_all(r.item_list, simpler.item_list)
        AND abs(simpler.lift - r.lift) < 0.01 AND abs(simpler.confidence - r.confidence) < 0.01
    GROUP BY ALL
), walk (rank, kept_ranks, blocked_by) AS (
    SELECT 0, []::INTEGER[], NULL::INTEGER
    UNION ALL
    SELECT
        rivals.rank,
        if(list_has_any(kept_ranks, simpler_ranks), kept_ranks, kept_ranks || [rivals.rank]),
        list_min(list_intersect(kept_ranks, simpler_ranks))
    FROM walk
    JOIN rivals ON rivals.rank = walk.rank + 1
)
SELECT
    rank, antecedent, rhs, blocked_by IS NULL AS kept,
    if(blocked_by IS NULL, len(kept_ranks), NULL)::INTEGER AS kept_rank, blocked_by
FROM rivals
JOIN walk USING (rank)
