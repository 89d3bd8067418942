-- Each player's clutch points against the season rates of the possessions they used.
-- uses: credited_plays
SELECT player_id, count(DISTINCT season_year) AS seasons, count(*) AS possessions_used,
    sum(points)::BIGINT AS points, sum(season_rate) AS expected_points,
    100 * sum(points) / nullif(expected_points, 0) AS scoring_index
FROM (
    SELECT *, avg(points) OVER (PARTITION BY season_year) AS season_rate
    FROM credited_plays
    WHERE clutch AND player_id IS NOT NULL AND season_year IS NOT NULL AND 1 IN (fga, fta, turnover)
)
GROUP BY player_id
