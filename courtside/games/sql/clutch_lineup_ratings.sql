-- The clutch points and possessions for and against each team's five-player units.
-- uses: credited_plays, player_stints, team_possessions, game_register
SELECT *,
    100 * (points_for / nullif(possessions_for, 0) - points_against / nullif(possessions_against, 0)) AS net_rating
FROM (
    SELECT team_id, if(len(unit) = 5, array_to_string(unit, ','), NULL) AS lineup,
        count(DISTINCT game_id) AS games,
        sum(if(own, points, 0))::BIGINT AS points_for, sum(if(own, 0, points))::BIGINT AS points_against,
        count(DISTINCT (game_id, possession_no)) FILTER (own) AS possessions_for,
        count(DISTINCT (game_id, possession_no)) FILTER (NOT own) AS possessions_against
    FROM (
        SELECT p.game_id, p.points, t.possession_no, p.side = sides.side AS own,
            if(sides.side = 'home', g.team_id_home, g.team_id_away) AS team_id,
            (
                SELECT list_sort(list(DISTINCT s.player_id)) FROM player_stints AS s
                WHERE s.game_id = p.game_id AND s.side = sides.side AND p.seq BETWEEN s.from_seq AND s.to_seq
            ) AS unit
        FROM credited_plays AS p
        JOIN game_register AS g ON g.game_id = p.game_id
        JOIN team_possessions AS t ON t.game_id = p.game_id AND p.seq BETWEEN t.first_seq AND t.last_seq,
            unnest(['home', 'away']) AS sides (side)
        WHERE p.clutch AND p.side IS NOT NULL AND p.eventmsgtype BETWEEN 1 AND 5
    )
    GROUP BY ALL
)
