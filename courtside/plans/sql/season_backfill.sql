-- Rows and points per season, before and after the seasons 2020 to 2029 take their revised rows.
-- uses: dated_clutch_events_of_revised_plays, dated_clutch_events
SELECT season_year,
    coalesce(season_year BETWEEN 2020 AND 2029, false) AS refreshed,
    count(*) FILTER (stored_before) AS rows_before,
    count(*) FILTER (stored_after) AS rows_after,
    sum(if(stored_before, points, 0))::BIGINT AS points_before,
    sum(if(stored_after, points, 0))::BIGINT AS points_after
FROM (
    SELECT season_year, points, true AS stored_before, (season_year BETWEEN 2020 AND 2029) IS NOT TRUE AS stored_after
    FROM dated_clutch_events
    UNION ALL
    SELECT season_year, points, false, true
    FROM dated_clutch_events_of_revised_plays
    WHERE season_year BETWEEN 2020 AND 2029
)
GROUP BY season_year
