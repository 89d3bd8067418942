-- The unanswered scoring runs of at least eight points that reach into the clutch.
-- uses: credited_plays
SELECT game_id, side, min(seq) AS first_seq, max(seq) AS last_seq,
    sum(scored)::BIGINT AS points, sum(if(clutch, scored, 0))::BIGINT AS clutch_points,
    arg_min(margin_before, seq) AS margin_before, arg_max(margin_after, seq) AS margin_after
FROM (
    SELECT game_id, side, seq, clutch, margin_before, margin_after, points AS scored,
        row_number() OVER (PARTITION BY game_id ORDER BY seq)
            - row_number() OVER (PARTITION BY game_id, side ORDER BY seq) AS run
    FROM credited_plays
    WHERE points > 0 AND side IS NOT NULL
)
GROUP BY game_id, side, run
HAVING points >= 8 AND clutch_points > 0
