-- The twenty most efficient players in the low-usage cohort.
-- uses: low_usage_cohort
SELECT player_id, player_name, clutch_games_played, clutch_possessions_used, usage_per_game,
    clutch_points, points_per_poss, clutch_fg_attempts, clutch_fg_pct
FROM low_usage_cohort
ORDER BY points_per_poss DESC, player_id, player_name
LIMIT 20
