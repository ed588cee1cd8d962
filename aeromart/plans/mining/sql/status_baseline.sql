SELECT
    flight_status,
    count(*) AS status_count,
    (sum(count(*)) OVER ())::BIGINT AS total_rows,
    count(*) / sum(count(*)) OVER () AS share
FROM basket_facts
GROUP BY flight_status
