-- Lead changes, ties, largest leads and the comeback of each game.
-- uses: game_timeline
SELECT game_id,
    arg_max(margin_after, seq) AS final_margin,
    count(*) FILTER (sign(margin_after) * sign(previous_lead) < 0) AS lead_changes,
    count(*) FILTER (margin_after = 0 AND margin_before <> 0) AS times_tied,
    greatest(max(margin_after)::BIGINT, 0) AS max_home_lead,
    greatest(-(min(margin_after)::BIGINT), 0) AS max_away_lead,
    CASE sign(final_margin) WHEN 1 THEN max_away_lead WHEN -1 THEN max_home_lead END AS comeback,
    count(*) FILTER (clutch) AS clutch_plays
FROM (
    SELECT *, lag(margin_after) OVER (PARTITION BY game_id, margin_after = 0 ORDER BY seq) AS previous_lead
    FROM game_timeline
)
GROUP BY game_id
