-- Each cleaned play in the window, paired with every classified play of the same key.
-- uses: cleaned_plays, classified_events, clock_readings
SELECT w.game_id, w.season_id, w.eventnum, c.seconds_left, w.score_margin,
    f.player1_id AS player_id, f.player_name_full AS player_name,
    points, fg_make, fg_miss, ft_make, ft_miss, rebound, assist, steal, turnover
FROM cleaned_plays AS w
JOIN clock_readings AS c ON c.time_remaining = w.time_remaining
JOIN classified_events AS f ON f.game_id = w.game_id AND f.eventnum = w.eventnum
WHERE w.period = 4 AND c.seconds_left <= 300 AND w.score_margin BETWEEN -5 AND 5
