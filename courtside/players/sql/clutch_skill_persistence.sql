-- Per era, the weighted correlation between consecutive seasons of the clutch shooting edge and of other shooting.
-- uses: credited_plays, game_register
WITH seasons AS (
    SELECT player_id, season_year, era, count(*) FILTER (clutch) AS shots,
        avg(fgm) FILTER (NOT clutch) AS rest,
        avg(fgm) FILTER (clutch) - rest AS edge
    FROM credited_plays JOIN game_register USING (game_id, season_year)
    WHERE fga = 1
    GROUP BY player_id, season_year, era
    HAVING edge IS NOT NULL
), pairs AS (
    SELECT a.era, 2 * a.shots * b.shots / (a.shots + b.shots) AS weight,
        unnest(['edge', 'rest']) AS measure, unnest([a.edge, a.rest]) AS x, unnest([b.edge, b.rest]) AS y
    FROM seasons AS a JOIN seasons AS b ON b.player_id = a.player_id AND b.season_year = a.season_year + 1
), centred AS (
    SELECT era, measure, weight / sum(weight) OVER same AS share,
        x - sum(weight * x) OVER same / sum(weight) OVER same AS dx,
        y - sum(weight * y) OVER same / sum(weight) OVER same AS dy
    FROM pairs WINDOW same AS (PARTITION BY era, measure)
), related AS (
    SELECT era, measure, count(*) AS season_pairs, sqrt(sum(share * share)) AS standard_error,
        CASE WHEN least(sum(share * dx * dx), sum(share * dy * dy)) > 1e-12
            THEN sum(share * dx * dy) / sqrt(sum(share * dx * dx) * sum(share * dy * dy)) END AS correlation
    FROM centred GROUP BY era, measure
)
SELECT era, e.season_pairs, e.correlation AS edge_correlation, r.correlation AS rest_correlation, e.standard_error
FROM related AS e JOIN related AS r USING (era)
WHERE e.measure = 'edge' AND r.measure = 'rest'
