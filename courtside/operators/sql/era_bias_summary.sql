-- Clutch volume, shooting and scoring per era.
-- uses: dated_clutch_events
SELECT *,
    total_fg_make + total_fg_miss AS fg_attempts,
    total_ft_make + total_ft_miss AS ft_attempts,
    total_fg_make / nullif(fg_attempts, 0) AS fg_pct,
    total_ft_make / nullif(ft_attempts, 0) AS ft_pct,
    total_points / clutch_events AS points_per_event,
    total_points / clutch_games AS points_per_game,
    total_turnovers / clutch_games AS turnovers_per_game
FROM (
    SELECT era, count(*) AS clutch_events,
        count(DISTINCT game_id) AS clutch_games, count(DISTINCT player_id) AS unique_players,
        sum(points)::BIGINT AS total_points,
        sum(fg_make)::BIGINT AS total_fg_make, sum(fg_miss)::BIGINT AS total_fg_miss,
        sum(ft_make)::BIGINT AS total_ft_make, sum(ft_miss)::BIGINT AS total_ft_miss,
        sum(turnover)::BIGINT AS total_turnovers
    FROM dated_clutch_events
    GROUP BY era
)
