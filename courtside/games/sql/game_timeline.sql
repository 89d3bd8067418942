-- The accepted plays in order, with the margin before and after each.
-- uses: play_verdicts, game_register
SELECT game_id, eventnum, seq, season_year, period, seconds_left, eventmsgtype,
    lag(margin_after, 1, 0) OVER (PARTITION BY game_id ORDER BY seq) AS margin_before,
    margin_after,
    period = 4 AND seconds_left <= 300 AND margin_before BETWEEN -5 AND 5 AS clutch
FROM (
    SELECT *,
        (row_number() OVER so_far)::INTEGER AS seq,
        coalesce(last_value(score_margin IGNORE NULLS) OVER so_far, 0) AS margin_after
    FROM play_verdicts JOIN game_register USING (game_id)
    WHERE reason IS NULL
    WINDOW so_far AS (PARTITION BY game_id ORDER BY period, seconds_left DESC, eventnum)
)
