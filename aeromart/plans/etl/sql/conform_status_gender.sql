WITH labelled AS (
    SELECT
        src_pos,
        CASE
            WHEN lower(flight_status) IN ('on time', 'ontime') THEN 'On Time'
            WHEN lower(flight_status) = 'delayed' THEN 'Delayed'
            WHEN lower(flight_status) IN ('cancelled', 'canceled') THEN 'Cancelled'
            ELSE coalesce(flight_status, 'Unknown')
        END AS flight_status,
        regexp_extract_all(gender, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+') AS runs
    FROM tidy_flights
)
SELECT
    src_pos,
    flight_status,
    coalesce(
        array_to_string(list_transform(runs, lambda run: upper(run[1]) || lower(run[2:])), ''),
        'Unknown'
    ) AS gender,
    (flight_status = 'Delayed')::INTEGER AS delayed_flag,
    (flight_status = 'Cancelled')::INTEGER AS cancelled_flag,
    (flight_status = 'On Time')::INTEGER AS ontime_flag
FROM labelled
