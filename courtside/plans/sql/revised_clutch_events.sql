-- The clutch table after the feed.
-- uses: clutch_events_of_revised_plays
SELECT * FROM clutch_events_of_revised_plays
