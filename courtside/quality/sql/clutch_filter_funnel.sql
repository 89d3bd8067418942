-- The joined plays of each season that survive each clutch condition in turn.
-- uses: standard_plays, games_load, players_load, clock_readings
SELECT season_id,
    count(*) AS plays,
    count(*) FILTER (seconds_left IS NULL) AS unparsed_clocks,
    count(*) FILTER (period = 4) AS fourth_period,
    count(*) FILTER (period = 4 AND seconds_left <= 300) AS last_five_minutes,
    count(*) FILTER (period = 4 AND seconds_left <= 300 AND coalesce(score_margin, 0) BETWEEN -5 AND 5) AS clutch_plays,
    count(*) FILTER (period = 4 AND seconds_left <= 300 AND score_margin IS NULL) AS assumed_ties,
    clutch_plays / plays AS clutch_share
FROM standard_plays
JOIN games_load USING (game_id)
LEFT JOIN players_load ON person_id = player1_id
LEFT JOIN clock_readings USING (time_remaining)
GROUP BY season_id
