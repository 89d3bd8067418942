-- The distinct combinations of game, season, date and teams.
-- uses: standard_games
SELECT DISTINCT game_id, season_id, game_date, team_id_home, team_id_away FROM standard_games
