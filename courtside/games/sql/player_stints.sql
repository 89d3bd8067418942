-- Each player's stretches on court: the nth start of a period, paired with the nth departure.
-- uses: credited_plays
WITH mentions AS (
    SELECT game_id, period, side, seq, seconds_left,
        unnest([player_id, entering_id]) AS person,
        unnest([if(eventmsgtype = 8, 'off', 'play'), 'on']) AS move
    FROM credited_plays
    WHERE side IS NOT NULL AND player_id IS DISTINCT FROM entering_id
),
periods AS (
    SELECT game_id, period, min(seq) AS least_seq, max(seq) AS greatest_seq FROM credited_plays GROUP BY ALL
),
moves AS (
    SELECT game_id, period, side, person, move, seq, seconds_left, seq AS moment FROM mentions WHERE move <> 'play'
    UNION ALL
    SELECT game_id, period, side, person, 'on', least_seq, if(period > 4, 300, 720), 0
    FROM mentions JOIN periods USING (game_id, period)
    GROUP BY game_id, period, side, person, least_seq
    HAVING arg_min(move, seq) <> 'on'
),
changes AS (
    SELECT *, row_number() OVER (PARTITION BY game_id, period, side, person, move ORDER BY moment) AS nth
    FROM (
        SELECT * FROM moves
        WHERE person IS NOT NULL
        QUALIFY move IS DISTINCT FROM lag(move) OVER (PARTITION BY game_id, period, side, person ORDER BY moment)
    )
)
SELECT game_id, period, side, person AS player_id, nth::INTEGER AS stint_no,
    came.seq AS from_seq, coalesce(went.seq, greatest_seq) AS to_seq,
    came.seconds_left AS from_seconds, coalesce(went.seconds_left, 0) AS to_seconds
FROM (SELECT * FROM changes WHERE move = 'on') AS came
LEFT JOIN (SELECT * FROM changes WHERE move = 'off') AS went USING (game_id, period, side, person, nth)
JOIN periods USING (game_id, period)
