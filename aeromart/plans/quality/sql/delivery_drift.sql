WITH records AS (
    SELECT false AS is_new, b.*, airport_type, scheduled_service
    FROM analysis_base AS b
    JOIN dw_airport USING (airport_key)
    UNION ALL BY NAME
    SELECT true AS is_new, * FROM integrate_flight_records
), shares AS (
    SELECT
        attribute,
        count(*) FILTER (NOT is_new) AS standing,
        count(*) FILTER (is_new) AS delivered,
        standing / nullif(sum(standing) OVER (PARTITION BY attribute), 0) AS standing_share,
        delivered / nullif(sum(delivered) OVER (PARTITION BY attribute), 0) AS delivered_share
    FROM records UNPIVOT INCLUDE NULLS (value FOR attribute IN (
        flight_status, continent_name, country_code, airport_type, scheduled_service,
        navaid_count_bucket, age_group, gender
    ))
    GROUP BY attribute, value
)
SELECT
    attribute,
    count(*) FILTER (standing = 0) AS new_values,
    count(*) FILTER (delivered = 0) AS vanished_values,
    sum(abs(delivered_share - standing_share)) / 2 AS distance
FROM shares
GROUP BY attribute
