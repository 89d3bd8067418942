-- The year, era and phase of every season id in the games, the null id included.
-- uses: standard_games
SELECT
    season_id,
    number % 10000 AS season_year,
    CASE WHEN season_year BETWEEN 1990 AND 2029 THEN (season_year // 10 * 10) || 's' ELSE 'Other/Unknown' END AS era,
    CASE WHEN number BETWEEN 10000 AND 19999 THEN 'preseason'
         WHEN number BETWEEN 20000 AND 29999 THEN 'regular'
         WHEN number BETWEEN 40000 AND 49999 THEN 'playoffs'
         ELSE 'other' END AS phase
FROM (
    SELECT DISTINCT season_id,
        try_cast(regexp_extract(season_id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER) AS number
    FROM standard_games
)
