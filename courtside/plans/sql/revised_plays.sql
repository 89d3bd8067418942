-- The source plays with the feed applied.
-- uses: parsed_plays, feed_winners, feed_plays
SELECT * EXCLUDE (time_remaining, score_margin) FROM parsed_plays ANTI JOIN feed_winners USING (game_id, eventnum)
UNION ALL BY NAME
SELECT * FROM feed_plays
