SELECT *, false AS is_new FROM dw_passenger
UNION ALL
SELECT
    (SELECT coalesce(max(passenger_key), 0) FROM dw_passenger)
        + row_number() OVER (ORDER BY src_pos),
    passenger_id, first_name, last_name, gender, age, age_group, nationality, true
FROM keyed_flight_records
WHERE src_pos = passenger_pos AND passenger_lookup_key NOT IN (
    SELECT coalesce(passenger_id, concat(first_name, '|', last_name)) FROM dw_passenger
)
