-- Clutch totals for every subset of era, phase, side and stretch.
-- uses: credited_plays, game_register
SELECT coalesce(era, 'ALL') AS era, coalesce(phase, 'ALL') AS phase,
    coalesce(side, 'ALL') AS side, coalesce(stretch, 'ALL') AS stretch,
    count(DISTINCT game_id) AS games, count(DISTINCT player_id) AS players,
    sum(points)::BIGINT AS points, sum(fga)::BIGINT AS fga, sum(turnover)::BIGINT AS turnovers,
    sum(fgm) / nullif(sum(fga), 0) AS fg_pct,
    sum(three_pt) / nullif(sum(fga), 0) AS three_share,
    sum(ftm) / nullif(sum(fta), 0) AS ft_pct
FROM (
    SELECT *, if(seconds_left <= 120, 'final_two', 'earlier') AS stretch
    FROM credited_plays JOIN game_register USING (game_id)
    WHERE clutch AND side IS NOT NULL
) AS plays
GROUP BY CUBE (plays.era, plays.phase, plays.side, plays.stretch)
HAVING count(*) > 0
