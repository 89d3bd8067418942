-- The 13 play columns, with the margin left null where it is missing or unreadable.
-- uses: parsed_plays
SELECT game_id, eventnum, eventmsgtype, eventmsgactiontype, period, time_remaining, score_margin,
    person1type, player1_id, player2_id, player3_id, homedescription, visitordescription
FROM parsed_plays
