-- Every ranked player's cohorts, and the percentiles of the regulars.
-- uses: clutch_player_rankings, qualified_shooters, high_usage_cohort, low_usage_cohort
SELECT r.player_id, r.player_name, r.usage_per_game, r.points_per_poss,
    shooter.clutch_points IS NOT NULL AS qualified_shooter,
    high.clutch_points IS NOT NULL AS high_usage,
    low.clutch_points IS NOT NULL AS low_usage,
    usage_percentile, efficiency_percentile
FROM clutch_player_rankings AS r
LEFT JOIN qualified_shooters AS shooter USING (player_id, player_name)
LEFT JOIN high_usage_cohort AS high USING (player_id, player_name)
LEFT JOIN low_usage_cohort AS low USING (player_id, player_name)
LEFT JOIN (
    SELECT player_id, player_name,
        cume_dist() OVER (ORDER BY usage_per_game) AS usage_percentile,
        cume_dist() OVER (ORDER BY points_per_poss) AS efficiency_percentile
    FROM clutch_player_rankings
    WHERE clutch_games_played >= 20 AND points_per_poss IS NOT NULL
) USING (player_id, player_name)
