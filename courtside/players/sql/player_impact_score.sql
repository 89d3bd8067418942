-- Weighted production per game, and its surplus over the season average shrunk by five average games.
-- uses: player_game_box_scores, players_load
SELECT season_year, player_id,
    (SELECT max(player_name_full) FROM players_load WHERE person_id = player_id) AS player_name,
    count(*) AS games,
    avg(production) AS production_per_game,
    sum(production - season_average) / (count(*) + 5) AS impact_score
FROM (
    SELECT *, avg(production) OVER (PARTITION BY season_year) AS season_average
    FROM (
        SELECT season_year, player_id,
            (points + 0.4 * fgm - 0.7 * fga - 0.4 * (fta - ftm) + 0.4 * rebounds + 0.7 * assists + steals
                + 0.7 * blocks - 0.4 * fouls - turnovers + 0.5 * clutch_points)::DOUBLE AS production
        FROM player_game_box_scores
    )
)
GROUP BY season_year, player_id
