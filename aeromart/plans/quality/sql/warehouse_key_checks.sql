WITH members (table_name, id) AS (
    SELECT 'dw_date', date_key FROM dw_date
    UNION ALL SELECT 'dw_country', country_key FROM dw_country
    UNION ALL SELECT 'dw_region', region_key FROM dw_region
    UNION ALL SELECT 'dw_airport', airport_key FROM dw_airport
    UNION ALL SELECT 'dw_passenger', passenger_key FROM dw_passenger
    UNION ALL SELECT 'dw_flight_status', flight_status_key FROM dw_flight_status
    UNION ALL SELECT 'dw_fact', fact_id FROM dw_fact
), uses (table_name, id) AS (
    SELECT 'dw_date', date_key FROM dw_fact
    UNION ALL SELECT 'dw_country', country_key FROM dw_fact
    UNION ALL SELECT 'dw_region', region_key FROM dw_fact
    UNION ALL SELECT 'dw_airport', airport_key FROM dw_fact
    UNION ALL SELECT 'dw_passenger', passenger_key FROM dw_fact
    UNION ALL SELECT 'dw_flight_status', flight_status_key FROM dw_fact
), repeated AS (
    SELECT table_name, id FROM members GROUP BY ALL HAVING count(*) > 1
), orphans AS (
    SELECT * FROM uses ANTI JOIN members USING (table_name, id)
), unused AS (
    SELECT * FROM members ANTI JOIN uses USING (table_name, id)
), audited AS (
    SELECT unnest([
        'dw_date', 'dw_country', 'dw_region', 'dw_airport', 'dw_passenger', 'dw_flight_status',
        'dw_fact'
    ]) AS name
)
SELECT
    name AS table_name,
    (SELECT count(*) FROM members AS t WHERE t.table_name = name) AS row_count,
    (SELECT count(*) FROM repeated AS t WHERE t.table_name = name) AS duplicate_keys,
    if(
        name = 'dw_fact',
        (SELECT count(*) FROM dw_fact) - (SELECT count(*) FROM analysis_base),
        (SELECT count(*) FROM orphans AS t WHERE t.table_name = name)
    ) AS orphan_facts,
    if(name = 'dw_fact', NULL,
        (SELECT count(DISTINCT id) FROM orphans AS t WHERE t.table_name = name)) AS orphan_keys,
    if(name = 'dw_fact', NULL,
        (SELECT count(*) FROM unused AS t WHERE t.table_name = name)) AS unused_members
FROM audited
