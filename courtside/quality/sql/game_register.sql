-- The greatest version of each game, with its season, era, phase and winner.
-- uses: standard_games, season_readings
SELECT game_id, game_date, g.season_id, team_id_home, team_id_away, pts_home, pts_away,
    count(*) OVER (PARTITION BY game_id) AS source_rows,
    season_year, era, phase,
    CASE WHEN pts_home <> pts_away THEN pts_home > pts_away END AS home_won
FROM standard_games AS g JOIN season_readings AS s ON s.season_id IS NOT DISTINCT FROM g.season_id
WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_id
    ORDER BY game_date DESC NULLS LAST, g.season_id DESC NULLS LAST, team_id_home DESC NULLS LAST,
        team_id_away DESC NULLS LAST, pts_home DESC NULLS LAST, pts_away DESC NULLS LAST) = 1
