-- Every play of a known game, once per version of its game and per name of its player.
-- uses: plays_load, games_load, players_load
SELECT p.*, g.* EXCLUDE (game_id), n.player_name_full
FROM plays_load AS p
JOIN games_load AS g ON g.game_id = p.game_id
LEFT JOIN players_load AS n ON n.person_id = p.player1_id
