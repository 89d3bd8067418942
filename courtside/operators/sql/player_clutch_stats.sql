-- The career statistics of each id and name.
-- uses: player_totals
SELECT * EXCLUDE (whole_career, season_year) FROM player_totals WHERE whole_career
