-- The ranked players who use few possessions and score much from them.
-- uses: clutch_player_rankings
SELECT * FROM clutch_player_rankings
WHERE clutch_games_played >= 20 AND clutch_possessions_used >= 20 AND clutch_fg_attempts >= 10
    AND usage_per_game <= 2.0 AND points_per_poss >= 1.1
