-- The statistics of named players, with efficiency and usage.
-- uses: player_clutch_stats
SELECT *,
    clutch_points / nullif(clutch_possessions_used, 0) AS points_per_poss,
    clutch_possessions_used / clutch_games_played AS usage_per_game
FROM player_clutch_stats
WHERE player_name IS NOT NULL
