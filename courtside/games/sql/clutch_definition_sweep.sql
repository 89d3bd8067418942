-- Volume, accuracy and the leading scorer under eighteen definitions of the clutch.
-- uses: credited_plays
WITH definitions AS (
    SELECT *, unnest([false, true]) AS overtime
    FROM (SELECT *, unnest([60, 120, 300]) AS max_seconds FROM (SELECT unnest([3, 5, 10]) AS max_margin))
),
selected AS (
    SELECT *, sum(points) OVER (PARTITION BY max_margin, max_seconds, overtime, player_id) AS player_points
    FROM definitions
    LEFT JOIN credited_plays
        ON (period = 4 OR (overtime AND period > 4))
        AND seconds_left <= max_seconds AND margin_before BETWEEN -max_margin AND max_margin
)
SELECT max_margin, max_seconds, overtime,
    count(game_id) AS plays, count(DISTINCT game_id) AS games,
    coalesce(sum(points), 0)::BIGINT AS points, coalesce(sum(fga), 0)::BIGINT AS fga,
    sum(fgm) / nullif(sum(fga), 0) AS fg_pct,
    first(player_id ORDER BY player_points DESC, player_id) FILTER (player_id IS NOT NULL) AS top_scorer
FROM selected
GROUP BY max_margin, max_seconds, overtime
