-- Points per event in the final two minutes and in the clutch window before them.
-- uses: clutch_events
SELECT (seconds_left <= 120)::INTEGER AS final_two_minutes,
    if(seconds_left <= 120, 'Final 2 Minutes', 'Earlier Clutch Window') AS label,
    avg(points) AS avg_points
FROM clutch_events
GROUP BY ALL
ORDER BY final_two_minutes
