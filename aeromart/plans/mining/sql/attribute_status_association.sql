WITH observations AS (
    SELECT attribute, value, flight_status
    FROM basket_facts UNPIVOT INCLUDE NULLS (value FOR attribute IN (
        quarter, continent_name, airport_type, scheduled_service, navaid_count_bucket, age_group,
        gender, nationality
    ))
), statuses AS (
    SELECT flight_status AS status, status_count, total_rows FROM status_baseline
), cells AS (
    SELECT
        attribute, value, status, total_rows,
        count(*) FILTER (flight_status = status) AS observed,
        count(*) * status_count / total_rows AS expected
    FROM observations, statuses
    GROUP BY attribute, value, status, status_count, total_rows
), tested AS (
    SELECT
        attribute, total_rows,
        count(DISTINCT [value]) AS value_count,
        count(DISTINCT status) AS label_count,
        sum((observed - expected) ** 2 / expected) AS chi_square
    FROM cells
    GROUP BY attribute, total_rows
)
SELECT
    * EXCLUDE (total_rows),
    sqrt(chi_square / nullif(total_rows * (least(value_count, label_count) - 1), 0)) AS cramers_v
FROM tested
