WITH pieces AS (
    SELECT src_pos, departure_date AS text, regexp_split_to_array(departure_date, '[-/]') AS p
    FROM tidy_flights
), parsed AS (
    SELECT
        src_pos,
        text,
        CASE
            WHEN contains(text, '0000') THEN NULL
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text AS DATE)
            WHEN NOT regexp_full_match(text, '\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}') THEN NULL
            WHEN try_cast(p[1] AS INTEGER) > 12
                THEN try_cast(p[3] || '-' || p[2] || '-' || p[1] AS DATE)
            ELSE try_cast(p[3] || '-' || p[1] || '-' || p[2] AS DATE)
        END AS full_date
    FROM pieces
)
SELECT
    src_pos,
    CASE WHEN text IS NULL THEN 'missing' WHEN full_date IS NULL THEN 'invalid' ELSE 'ok' END
        AS date_state,
    full_date,
    day(full_date)::INTEGER AS day_of_month,
    month(full_date)::INTEGER AS month,
    monthname(full_date) AS month_name,
    'Q' || quarter(full_date) AS quarter,
    year(full_date)::INTEGER AS year
FROM parsed
