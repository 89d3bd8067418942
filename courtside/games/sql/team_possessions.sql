-- The unbroken runs of one side's plays on the ball within a period.
-- uses: credited_plays
SELECT game_id,
    row_number() OVER (PARTITION BY game_id ORDER BY min(seq))::INTEGER AS possession_no,
    period, side, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS plays, sum(points)::BIGINT AS points,
    arg_min(seconds_left, seq) AS seconds_left, arg_min(margin_before, seq) AS margin_before,
    arg_min(clutch, seq) AS clutch
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY game_id ORDER BY seq)
            - row_number() OVER (PARTITION BY game_id, period, side ORDER BY seq) AS run
    FROM credited_plays
    WHERE side IS NOT NULL AND eventmsgtype BETWEEN 1 AND 5
)
GROUP BY game_id, period, side, run
