SELECT * FROM cube_level_totals
