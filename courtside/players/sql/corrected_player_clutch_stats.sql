-- Each player's corrected totals and rates over the clutch plays.
-- uses: play_participants
SELECT *,
    fga + fta + turnovers AS possessions_used,
    fgm / nullif(fga, 0) AS fg_pct,
    ftm / nullif(fta, 0) AS ft_pct,
    points / nullif(possessions_used, 0) AS points_per_poss,
    possessions_used / games AS usage_per_game
FROM (
    SELECT player_id, count(DISTINCT game_id) AS games,
        sum(COLUMNS('^(points|fgm|fga|ftm|fta|rebounds|turnovers|fouls|assists|steals|blocks)$'))::BIGINT
    FROM play_participants
    WHERE clutch
    GROUP BY player_id
)
