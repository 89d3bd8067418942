-- The clutch points for and against during each player's stints.
-- uses: player_stints, credited_plays
SELECT s.player_id,
    count(DISTINCT s.game_id) AS games,
    sum(if(s.side = p.side, points, 0))::BIGINT AS points_for,
    sum(if(s.side = p.side, 0, points))::BIGINT AS points_against,
    points_for - points_against AS plus_minus
FROM player_stints AS s
JOIN credited_plays AS p ON p.game_id = s.game_id AND p.seq BETWEEN s.from_seq AND s.to_seq
WHERE p.clutch AND p.side IS NOT NULL
GROUP BY s.player_id
