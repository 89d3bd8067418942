-- Regular-season totals per player, labelled with their vote share.
-- uses: player_game_box_scores, game_register
WITH votes AS (
    SELECT * FROM mvp_votes WHERE person_id IS NOT NULL AND vote_share BETWEEN 0 AND 1
),
totals AS (
    SELECT season_year, player_id, count(*) AS games,
        count(*) FILTER ((side = 'home' AND home_won) OR (side = 'away' AND NOT home_won)) AS wins,
        sum(points)::BIGINT AS points, sum(fgm)::BIGINT AS fgm, sum(fga)::BIGINT AS fga,
        sum(rebounds)::BIGINT AS rebounds, sum(assists)::BIGINT AS assists, sum(steals)::BIGINT AS steals,
        sum(blocks)::BIGINT AS blocks, sum(turnovers)::BIGINT AS turnovers,
        sum(clutch_points)::BIGINT AS clutch_points, sum(clutch_possessions)::BIGINT AS clutch_possessions
    FROM player_game_box_scores JOIN game_register USING (game_id, season_year)
    WHERE phase = 'regular'
    GROUP BY season_year, player_id
)
SELECT *,
    (SELECT max(if(v.person_id = t.player_id, v.vote_share, 0)) FROM votes AS v WHERE v.season_year = t.season_year)
        AS vote_share
FROM totals AS t
