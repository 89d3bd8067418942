-- Each player's running clutch total, and their efficiency over the last ten games.
-- uses: player_game_box_scores, game_register
SELECT player_id, game_id, game_date,
    row_number() OVER career AS game_no,
    clutch_points,
    (sum(clutch_points) OVER career)::BIGINT AS career_points,
    sum(clutch_points) OVER recent / sum(clutch_possessions) OVER recent AS last10_points_per_poss
FROM player_game_box_scores JOIN game_register USING (game_id)
WHERE clutch_possessions > 0 AND game_date IS NOT NULL
WINDOW
    career AS (PARTITION BY player_id ORDER BY game_date, game_id),
    recent AS (PARTITION BY player_id ORDER BY game_date, game_id ROWS 9 PRECEDING)
