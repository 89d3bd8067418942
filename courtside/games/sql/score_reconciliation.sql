-- Each game's official score against the points in its plays.
-- uses: credited_plays, game_register
SELECT game_id, pts_home, pts_away,
    count(seq) AS plays,
    coalesce(sum(points) FILTER (side = 'home'), 0)::BIGINT AS home_points,
    coalesce(sum(points) FILTER (side = 'away'), 0)::BIGINT AS away_points,
    arg_max(margin_after, seq) AS last_margin,
    CASE WHEN plays = 0 THEN 'no_plays'
         WHEN pts_home IS NULL OR pts_away IS NULL THEN 'no_score'
         WHEN home_points = pts_home AND away_points = pts_away THEN 'match'
         ELSE 'mismatch' END AS status
FROM game_register LEFT JOIN credited_plays USING (game_id)
GROUP BY game_id, pts_home, pts_away
