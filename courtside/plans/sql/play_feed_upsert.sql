-- The cleaned plays after the feed, each with the message that brought it.
-- uses: plays_load_of_revised_plays, feed_winners
SELECT p.*, w.message_id
FROM plays_load_of_revised_plays AS p LEFT JOIN feed_winners AS w USING (game_id, eventnum)
