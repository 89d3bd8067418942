-- The games and players with several versions, and the rows that each adds to a join.
-- uses: plays_load, games_load, players_load
SELECT *, plays * (versions - 1) AS extra_rows
FROM (
    SELECT 'game' AS dimension, game_id AS key_value, count(*) AS versions,
        (SELECT count(*) FROM plays_load AS p WHERE p.game_id = g.game_id) AS plays
    FROM games_load AS g GROUP BY game_id
    UNION ALL
    SELECT 'player', person_id::VARCHAR, count(*), (SELECT count(*) FROM plays_load WHERE player1_id = person_id)
    FROM players_load GROUP BY person_id
)
WHERE key_value IS NOT NULL AND versions > 1
