-- The timeline with corrected flags, points and credits.
-- uses: game_timeline, play_verdicts
SELECT t.*,
    CASE WHEN person1type IN (2, 4) THEN 'home' WHEN person1type IN (3, 5) THEN 'away' END AS side,
    CASE WHEN person1type IN (4, 5) THEN nullif(player1_id, 0) END AS player_id,
    (code IN (1, 2))::INTEGER AS fga,
    (code = 1)::INTEGER AS fgm,
    (code IN (1, 2) AND said ILIKE '%3pt%')::INTEGER AS three_pt,
    (code = 3)::INTEGER AS fta,
    (code = 3 AND NOT regexp_matches(said, '[^A-Za-z0-9][Mm][Ii][Ss][Ss][^A-Za-z0-9]'))::INTEGER AS ftm,
    (code = 4)::INTEGER AS rebound,
    (code = 5)::INTEGER AS turnover,
    (code = 6)::INTEGER AS foul,
    fgm * (2 + three_pt) + ftm AS points,
    CASE WHEN code = 1 THEN nullif(player2_id, 0) END AS assist_by,
    CASE WHEN code = 5 THEN nullif(player2_id, 0) END AS steal_by,
    CASE WHEN code = 2 THEN nullif(player3_id, 0) END AS block_by,
    CASE WHEN code = 8 THEN nullif(player2_id, 0) END AS entering_id
FROM game_timeline AS t
JOIN (
    SELECT *, eventmsgtype AS code, concat('|', homedescription, '|', visitordescription, '|') AS said
    FROM play_verdicts WHERE reason IS NULL
) USING (game_id, eventnum)
