-- Every game row, with its id unpadded and empty text as null.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(game_id, '[0-9]+') THEN coalesce(nullif(ltrim(game_id, '0'), ''), '0')
         ELSE nullif(game_id, '') END AS game_id,
    nullif(season_id, '') AS season_id)
FROM games
