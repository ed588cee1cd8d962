SELECT
    'bq1' AS question, count(*) AS row_count, coalesce(sum(total_records), 0)::BIGINT AS record_sum
FROM disruption_rate_leaders
UNION ALL
SELECT 'bq2', count(*), coalesce(sum(status_count), 0)::BIGINT FROM status_mix_by_period
UNION ALL
SELECT 'bq3', count(*), coalesce(sum(status_count), 0)::BIGINT FROM busiest_airports_status_mix
UNION ALL
SELECT 'bq4', count(*), coalesce(sum(total_records), 0)::BIGINT FROM navaid_performance_by_level
UNION ALL
SELECT 'bq5', count(*), coalesce(sum(status_count), 0)::BIGINT FROM segment_status_mix
