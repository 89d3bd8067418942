-- The player statistics after the feed, and whether each row differs from before it.
-- uses: player_clutch_stats_of_revised_plays, player_clutch_stats
SELECT *, NOT EXISTS (SELECT 1 FROM player_clutch_stats AS earlier WHERE earlier IS NOT DISTINCT FROM later) AS changed
FROM player_clutch_stats_of_revised_plays AS later
