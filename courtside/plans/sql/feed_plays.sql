-- The plays that the feed currently holds, in the columns of the source.
-- uses: feed_winners
SELECT * EXCLUDE (message_id, sent_at, received_at, op, time_remaining, score_margin)
FROM feed_winners
WHERE op = 'upsert'
