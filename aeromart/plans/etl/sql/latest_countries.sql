SELECT *
FROM stage_countries
WHERE country_code IS NOT NULL
QUALIFY src_pos = max(src_pos) OVER (PARTITION BY country_code)
