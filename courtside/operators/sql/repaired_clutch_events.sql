-- The clutch events with the margin carried forward, null descriptions read as empty, and overtime.
-- uses: standard_plays, games_load, players_load, clock_readings
SELECT game_id, season_id, eventnum, seconds_left, margin AS score_margin,
    player1_id AS player_id, player_name_full AS player_name,
    CASE WHEN eventmsgtype = 1 THEN if(said LIKE '%3pt%', 3, 2)
         WHEN eventmsgtype = 3 AND said NOT LIKE '%miss%' THEN 1
         ELSE 0 END AS points,
    (eventmsgtype = 1)::INTEGER AS fg_make,
    (eventmsgtype = 2)::INTEGER AS fg_miss,
    (eventmsgtype = 3 AND said NOT LIKE '%miss%')::INTEGER AS ft_make,
    (eventmsgtype = 3 AND said LIKE '%miss%')::INTEGER AS ft_miss,
    (said LIKE '%rebound%')::INTEGER AS rebound,
    (said LIKE '% ast%')::INTEGER AS assist,
    (said LIKE '%steal%')::INTEGER AS steal,
    (eventmsgtype = 5)::INTEGER AS turnover
FROM (
    SELECT *,
        lower(concat(homedescription, '|', visitordescription)) AS said,
        coalesce(score_margin, last_value(score_margin IGNORE NULLS) OVER so_far, 0) AS margin
    FROM standard_plays JOIN clock_readings USING (time_remaining)
    WHERE period IS NOT NULL
    WINDOW so_far AS (
        PARTITION BY game_id
        ORDER BY period, seconds_left DESC, eventnum NULLS LAST, score_margin NULLS LAST ROWS UNBOUNDED PRECEDING)
)
JOIN games_load USING (game_id)
LEFT JOIN players_load ON person_id = player1_id
WHERE period >= 4 AND seconds_left <= 300 AND margin BETWEEN -5 AND 5
