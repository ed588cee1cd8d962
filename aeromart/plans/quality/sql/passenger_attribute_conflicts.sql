WITH compared AS (
    SELECT
        passenger_id,
        src_pos,
        lower(first_name) <> lower(first_value(first_name) OVER history)
            OR lower(last_name) <> lower(first_value(last_name) OVER history) AS in_name,
        lower(gender) <> lower(first_value(gender) OVER history) AS in_gender,
        lower(nationality) <> lower(first_value(nationality) OVER history) AS in_nationality
    FROM tidy_flights
    WHERE passenger_id <> 'UNKNOWN'
    WINDOW history AS (PARTITION BY passenger_id ORDER BY src_pos)
)
SELECT
    passenger_id,
    min(src_pos) AS first_pos,
    count(*) AS record_count,
    count(*) FILTER (in_name OR in_gender OR in_nationality) AS conflicting_records,
    count(*) FILTER (in_name) AS name_conflicts,
    count(*) FILTER (in_gender) AS gender_conflicts,
    count(*) FILTER (in_nationality) AS nationality_conflicts
FROM compared
GROUP BY passenger_id
HAVING conflicting_records > 0
