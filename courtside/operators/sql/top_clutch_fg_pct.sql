-- The twenty most accurate qualified shooters.
-- uses: qualified_shooters
SELECT player_id, player_name, clutch_fg_attempts, clutch_fg_make, clutch_fg_miss, clutch_fg_pct,
    clutch_points, points_per_poss
FROM qualified_shooters
ORDER BY clutch_fg_pct DESC, player_id, player_name
LIMIT 20
