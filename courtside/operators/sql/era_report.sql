-- The headline figures of each era, in time order.
-- uses: era_bias_summary
SELECT era, clutch_events, clutch_games, unique_players, total_points,
    fg_pct, ft_pct, points_per_event, points_per_game, turnovers_per_game
FROM era_bias_summary
ORDER BY era
