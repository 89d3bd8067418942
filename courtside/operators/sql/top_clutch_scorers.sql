-- The twenty named players with the most points.
-- uses: clutch_player_rankings
SELECT player_id, player_name, clutch_points, clutch_games_played, clutch_possessions_used, points_per_poss
FROM clutch_player_rankings
ORDER BY clutch_points DESC, player_id, player_name
LIMIT 20
