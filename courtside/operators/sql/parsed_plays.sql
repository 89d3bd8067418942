-- Every play row with its id unpadded, empty text as null, and its margin as a number where it is readable.
SELECT
    * REPLACE (
        CASE WHEN regexp_full_match(game_id, '[0-9]+') THEN coalesce(nullif(ltrim(game_id, '0'), ''), '0')
             ELSE nullif(game_id, '') END AS game_id,
        nullif(homedescription, '') AS homedescription,
        nullif(visitordescription, '') AS visitordescription),
    nullif(pctimestring, '') AS time_remaining,
    CASE WHEN scoremargin = 'TIE' THEN 0
         ELSE try_cast(regexp_extract(scoremargin, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INTEGER)
    END AS score_margin
FROM play_by_play
