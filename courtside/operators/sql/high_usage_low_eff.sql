-- The twenty heaviest users in the high-usage cohort.
-- uses: high_usage_cohort
SELECT player_id, player_name, clutch_games_played, clutch_possessions_used, usage_per_game,
    clutch_points, points_per_poss, clutch_fg_attempts, clutch_fg_pct
FROM high_usage_cohort
ORDER BY usage_per_game DESC, points_per_poss, player_id, player_name
LIMIT 20
