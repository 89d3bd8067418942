-- Each player's accuracy in and outside the clutch, with the z-score of the difference.
-- uses: credited_plays
SELECT player_id,
    count(*) FILTER (clutch) AS clutch_fga, count(*) FILTER (NOT clutch) AS rest_fga,
    avg(fgm) FILTER (clutch) AS clutch_fg_pct, avg(fgm) FILTER (NOT clutch) AS rest_fg_pct,
    (clutch_fg_pct - rest_fg_pct)
        / nullif(sqrt(avg(fgm) * (1 - avg(fgm)) * (1 / clutch_fga + 1 / rest_fga)), 0) AS z_score
FROM credited_plays
WHERE fga = 1 AND player_id IS NOT NULL
GROUP BY player_id
HAVING clutch_fga > 0 AND rest_fga > 0
