-- The usable message that counts for each play.
-- uses: parsed_plays_of_feed_messages
SELECT * FROM parsed_plays_of_feed_messages
WHERE game_id IS NOT NULL AND eventnum IS NOT NULL AND op IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY game_id, eventnum ORDER BY sent_at DESC, message_id DESC) = 1
