-- The statistics of each season, id and name, with efficiency and usage.
-- uses: player_totals
SELECT * EXCLUDE (whole_career),
    clutch_points / nullif(clutch_possessions_used, 0) AS points_per_poss,
    clutch_possessions_used / clutch_games_played AS usage_per_game
FROM player_totals
WHERE NOT whole_career
