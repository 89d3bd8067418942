-- The distinct pairs of person id and name.
SELECT DISTINCT person_id, nullif(display_first_last, '') AS player_name_full FROM players
