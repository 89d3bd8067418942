-- The late scores that put the winner ahead for good.
-- uses: credited_plays, game_register
SELECT game_id, eventnum, period, seconds_left, side, player_id, points, margin_before
FROM (
    SELECT *,
        max(seq) FILTER (winner * margin_before <= 0) OVER whole_game AS deciding_seq,
        arg_max(winner * margin_after, seq) OVER whole_game AS final_lead
    FROM credited_plays
    JOIN (SELECT game_id, home_won, home_won::BIGINT * 2 - 1 AS winner FROM game_register) USING (game_id)
    WINDOW whole_game AS (PARTITION BY game_id)
)
WHERE seq = deciding_seq AND winner * margin_after > 0 AND final_lead > 0
    AND period >= 4 AND seconds_left <= 120 AND points > 0 AND side = if(home_won, 'home', 'away')
