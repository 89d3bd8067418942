-- How often the home side won from each minute and margin of the fourth period.
-- uses: game_timeline, game_register
SELECT (seconds_left + 59) // 60 AS minutes_left,
    least(greatest(margin_after, -15), 15) AS margin,
    count(DISTINCT game_id) AS games,
    count(DISTINCT game_id) FILTER (home_won) AS home_wins,
    (home_wins + 1) / (count(DISTINCT game_id) + 2) AS home_win_rate
FROM game_timeline JOIN game_register USING (game_id)
WHERE period = 4 AND home_won IS NOT NULL
GROUP BY minutes_left, margin
