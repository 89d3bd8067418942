-- The player statistics twice over: per season, and for the whole career.
-- uses: dated_clutch_events
SELECT
    grouping(season_year) = 1 AS whole_career, season_year, player_id, player_name,
    count(DISTINCT game_id) AS clutch_games_played,
    (sum(fg_make) + sum(fg_miss) + sum(ft_make) + sum(ft_miss) + sum(turnover))::BIGINT AS clutch_possessions_used,
    sum(points)::BIGINT AS clutch_points,
    sum(fg_make)::BIGINT AS clutch_fg_make,
    sum(fg_miss)::BIGINT AS clutch_fg_miss,
    clutch_fg_make + clutch_fg_miss AS clutch_fg_attempts,
    clutch_fg_make / nullif(clutch_fg_attempts, 0) AS clutch_fg_pct,
    sum(ft_make)::BIGINT AS clutch_ft_make,
    sum(ft_miss)::BIGINT AS clutch_ft_miss,
    clutch_ft_make + clutch_ft_miss AS clutch_ft_attempts,
    clutch_ft_make / nullif(clutch_ft_attempts, 0) AS clutch_ft_pct,
    sum(assist)::BIGINT AS clutch_assists,
    sum(rebound)::BIGINT AS clutch_rebounds,
    sum(steal)::BIGINT AS clutch_steals,
    sum(turnover)::BIGINT AS clutch_turnovers
FROM dated_clutch_events
WHERE player_id IS NOT NULL
GROUP BY player_id, player_name, ROLLUP (season_year)
