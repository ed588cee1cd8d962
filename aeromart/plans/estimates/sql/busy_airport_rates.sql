SELECT
    airport_key,
    sum(flight_record_count)::BIGINT AS total_records,
    sum(delayed_flag) / sum(flight_record_count) AS delayed_rate,
    sum(cancelled_flag) / sum(flight_record_count) AS cancelled_rate,
    sum(ontime_flag) / sum(flight_record_count) AS ontime_rate
FROM dw_fact
GROUP BY airport_key
HAVING total_records >= 30
