-- The classified plays of the last five minutes of period 4, within five points by their own margin.
-- uses: classified_events, clock_readings
SELECT game_id, season_id, eventnum, seconds_left, score_margin,
    player1_id AS player_id, player_name_full AS player_name,
    points, fg_make, fg_miss, ft_make, ft_miss, rebound, assist, steal, turnover
FROM classified_events JOIN clock_readings USING (time_remaining)
WHERE period = 4 AND seconds_left <= 300 AND score_margin BETWEEN -5 AND 5
