-- The ranked players who use many possessions and score little from them.
-- uses: clutch_player_rankings
SELECT * FROM clutch_player_rankings
WHERE clutch_games_played >= 20 AND clutch_possessions_used >= 50 AND clutch_fg_attempts >= 30
    AND usage_per_game >= 3.0 AND points_per_poss <= 0.9
