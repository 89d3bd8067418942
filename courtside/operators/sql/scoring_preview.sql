-- The twenty highest scorers, named or not.
-- uses: player_clutch_stats
SELECT * FROM player_clutch_stats ORDER BY clutch_points DESC, player_id, player_name NULLS FIRST LIMIT 20
