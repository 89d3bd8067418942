-- Every play, with a missing margin counted as a tie.
-- uses: standard_plays
SELECT * REPLACE (coalesce(score_margin, 0) AS score_margin) FROM standard_plays
