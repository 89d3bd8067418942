-- The twenty leading named scorers of each era, with their share of its points.
-- uses: dated_clutch_events
SELECT era,
    row_number() OVER (PARTITION BY era ORDER BY clutch_points DESC, player_id, player_name)::INTEGER AS place,
    player_id, player_name, clutch_points, clutch_games_played,
    clutch_points / nullif(era_points, 0) AS era_points_share
FROM (
    SELECT era, player_id, player_name,
        sum(points)::BIGINT AS clutch_points,
        count(DISTINCT game_id) AS clutch_games_played,
        sum(sum(points)) OVER (PARTITION BY era) AS era_points
    FROM dated_clutch_events
    GROUP BY era, player_id, player_name
)
WHERE player_id IS NOT NULL AND player_name IS NOT NULL
QUALIFY place <= 20
