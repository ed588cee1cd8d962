SELECT *, count(*) OVER (PARTITION BY iata_code) AS listing_count
FROM stage_airports
WHERE iata_code IS NOT NULL
QUALIFY src_pos = max(src_pos) OVER (PARTITION BY iata_code)
