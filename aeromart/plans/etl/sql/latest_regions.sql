SELECT *
FROM stage_regions
WHERE region_code IS NOT NULL
QUALIFY src_pos = max(src_pos) OVER (PARTITION BY region_code)
