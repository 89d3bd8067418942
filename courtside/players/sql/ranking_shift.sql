-- Every player's rank by clutch points, as published and as corrected.
-- uses: clutch_player_rankings, corrected_player_clutch_stats
SELECT player_id, published_points, corrected_points, published_rank, corrected_rank,
    published_rank - corrected_rank AS places_gained
FROM (
    SELECT player_id, clutch_points AS published_points, rank() OVER (ORDER BY clutch_points DESC) AS published_rank
    FROM (SELECT DISTINCT player_id, clutch_points FROM clutch_player_rankings)
)
FULL JOIN (
    SELECT player_id, points AS corrected_points, rank() OVER (ORDER BY points DESC) AS corrected_rank
    FROM corrected_player_clutch_stats
) USING (player_id)
