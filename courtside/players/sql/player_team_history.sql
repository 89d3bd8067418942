-- The unbroken spells of each player with one team.
-- uses: game_register
WITH days AS (
    SELECT player1_id AS player_id, game_date, player1_team_id AS team_id
    FROM play_by_play AS p
    JOIN game_register AS g ON g.game_id = regexp_replace(p.game_id, '^0*([0-9]+)$', '\1')
    WHERE person1type IN (4, 5) AND player1_id <> 0 AND player1_team_id IS NOT NULL AND game_date IS NOT NULL
    GROUP BY player1_id, game_date, player1_team_id
    QUALIFY row_number() OVER (PARTITION BY player1_id, game_date ORDER BY count(*) DESC, player1_team_id) = 1
)
SELECT player_id,
    min(game_date) AS valid_from,
    lead(min(game_date)) OVER (PARTITION BY player_id ORDER BY min(game_date)) AS valid_to,
    team_id,
    count(*) AS game_days
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY player_id ORDER BY game_date)
            - row_number() OVER (PARTITION BY player_id, team_id ORDER BY game_date) AS run
    FROM days
)
GROUP BY player_id, team_id, run
