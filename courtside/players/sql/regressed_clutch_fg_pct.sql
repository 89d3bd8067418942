-- Each shooter's clutch rate, weighted against the league's by the share of its variance that is talent.
-- uses: corrected_player_clutch_stats
WITH shooters AS (
    SELECT player_id, fga, fgm, fg_pct, sum(fgm) OVER () / sum(fga) OVER () AS rate, rate * (1 - rate) AS noise
    FROM corrected_player_clutch_stats
    WHERE fga > 0
),
spread AS (
    SELECT *,
        greatest(sum(fga * (fg_pct - rate) ** 2) OVER () - (count(*) OVER () - 1) * noise, 0)
            / nullif(sum(fga) OVER () - sum(fga * fga) OVER () / sum(fga) OVER (), 0) AS talent
    FROM shooters
)
SELECT player_id, fga, fgm, fg_pct,
    coalesce(talent / nullif(talent + noise / fga, 0), 0) AS reliability,
    reliability * fg_pct + (1 - reliability) * rate AS regressed_fg_pct
FROM spread
