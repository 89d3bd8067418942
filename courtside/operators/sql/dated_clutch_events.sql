-- The clutch events with their season year and era.
-- uses: clutch_events, season_readings
SELECT e.*, s.season_year, s.era
FROM clutch_events AS e JOIN season_readings AS s ON s.season_id IS NOT DISTINCT FROM e.season_id
