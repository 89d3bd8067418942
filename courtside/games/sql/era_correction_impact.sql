-- The published figures of each era beside the corrected ones.
-- uses: era_bias_summary, credited_plays, game_register
SELECT era,
    coalesce(p.clutch_events, 0) AS published_events, coalesce(c.events, 0) AS corrected_events,
    p.fg_pct AS published_fg_pct, c.fg_pct AS corrected_fg_pct,
    p.ft_pct AS published_ft_pct, c.ft_pct AS corrected_ft_pct,
    p.points_per_game AS published_points_per_game, c.points_per_game AS corrected_points_per_game
FROM era_bias_summary AS p
FULL JOIN (
    SELECT era, count(*) AS events,
        sum(fgm) / nullif(sum(fga), 0) AS fg_pct,
        sum(ftm) / nullif(sum(fta), 0) AS ft_pct,
        sum(points) / count(DISTINCT game_id) AS points_per_game
    FROM credited_plays JOIN game_register USING (game_id)
    WHERE clutch
    GROUP BY era
) AS c USING (era)
