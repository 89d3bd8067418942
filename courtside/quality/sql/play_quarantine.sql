-- The rejected versions of plays.
-- uses: play_verdicts
SELECT * EXCLUDE (seconds_left) FROM play_verdicts WHERE reason IS NOT NULL
