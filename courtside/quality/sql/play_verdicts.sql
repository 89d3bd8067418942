-- Every distinct version of a play, with the reason for rejecting it; null if it is accepted.
-- uses: standard_plays, game_register, clock_readings
SELECT * EXCLUDE (defect),
    coalesce(defect, CASE WHEN count(*) OVER (PARTITION BY game_id, eventnum, defect) > 1 THEN 'conflict' END) AS reason
FROM (
    SELECT *,
        CASE WHEN game_id IS NULL OR eventnum IS NULL THEN 'missing_key'
             WHEN game_id NOT IN (SELECT game_id FROM game_register) THEN 'unknown_game'
             WHEN period IS NULL OR period < 1 THEN 'bad_period'
             WHEN seconds_left IS NULL OR seconds_left > if(period > 4, 300, 720) THEN 'bad_clock'
             WHEN eventmsgtype IS NULL THEN 'missing_code' END AS defect
    FROM (SELECT *, count(*) AS copies FROM standard_plays GROUP BY ALL)
    LEFT JOIN clock_readings USING (time_remaining)
)
