WITH numbers AS (
    SELECT
        src_pos,
        CASE WHEN regexp_full_match(age, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN trunc(try_cast(age AS DOUBLE)) END AS years
    FROM tidy_flights
), ages AS (
    SELECT src_pos, (CASE WHEN years BETWEEN 0 AND 120 THEN years END)::INTEGER AS age FROM numbers
)
SELECT
    src_pos,
    age,
    CASE
        WHEN age BETWEEN 0 AND 17 THEN '0-17'
        WHEN age BETWEEN 18 AND 25 THEN '18-25'
        WHEN age BETWEEN 26 AND 35 THEN '26-35'
        WHEN age BETWEEN 36 AND 45 THEN '36-45'
        WHEN age BETWEEN 46 AND 60 THEN '46-60'
        WHEN age > 60 THEN '60+'
        ELSE 'Unknown'
    END AS age_group
FROM ages
