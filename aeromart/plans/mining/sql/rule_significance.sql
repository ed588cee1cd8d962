-- The pooled two-proportion test. The bar is the normal quantile for a risk of 0.05 / 4100.
WITH compared AS (
    SELECT
        *,
        nullif(total_rows - antecedent_count, 0) AS others,
        (status_count - support_count) / others AS share_among_others
    FROM status_rules
    JOIN status_baseline ON flight_status = rhs
)
SELECT
    antecedent, rhs, antecedent_count, lift,
    (confidence - share_among_others)
        / nullif(sqrt(share * (1 - share) * (1 / antecedent_count + 1 / others)), 0) AS z_score,
    coalesce(z_score > 4.220369294, false) AS significant
FROM compared
