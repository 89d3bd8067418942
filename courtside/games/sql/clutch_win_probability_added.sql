-- The change in their side's win expectancy over each player's clutch scores.
-- uses: credited_plays, win_expectancy_table
SELECT player_id, count(*) AS scoring_plays, sum(gain) AS wins_added, max(gain) AS best_gain
FROM (
    SELECT player_id,
        coalesce(earlier.home_win_rate, 0.5) AS rate_before,
        coalesce(later.home_win_rate, 0.5) AS rate_after,
        if(side = 'home', rate_after - rate_before, rate_before - rate_after) AS gain
    FROM credited_plays
    LEFT JOIN win_expectancy_table AS earlier
        ON earlier.minutes_left = (seconds_left + 59) // 60 AND earlier.margin = least(greatest(margin_before, -15), 15)
    LEFT JOIN win_expectancy_table AS later
        ON later.minutes_left = (seconds_left + 59) // 60 AND later.margin = least(greatest(margin_after, -15), 15)
    WHERE clutch AND points > 0 AND player_id IS NOT NULL
)
GROUP BY player_id
