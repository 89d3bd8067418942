-- The play keys whose rows differ between the archive and the archive with the feed applied.
-- uses: plays_load, play_feed_upsert, clock_readings
WITH versions AS (
    SELECT *, false AS is_new FROM plays_load
    UNION ALL BY NAME
    SELECT * EXCLUDE (message_id), true AS is_new FROM play_feed_upsert
), contents AS (
    SELECT game_id, eventnum, is_new,
        period = 4 AND seconds_left <= 300 AND score_margin BETWEEN -5 AND 5 AS clutch,
        list_transform([
            eventmsgtype::TEXT, eventmsgactiontype::TEXT, period::TEXT, time_remaining, score_margin::TEXT,
            person1type::TEXT, player1_id::TEXT, player2_id::TEXT, player3_id::TEXT, homedescription, visitordescription
        ], lambda cell: coalesce('=' || cell, 'null')) AS cells
    FROM versions LEFT JOIN clock_readings USING (time_remaining)
), sides AS (
    SELECT game_id, eventnum,
        list_sort(list(cells) FILTER (NOT is_new)) AS earlier, list_sort(list(cells) FILTER (is_new)) AS later,
        count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
        count(*) FILTER (clutch AND NOT is_new) AS old_clutch_rows,
        count(*) FILTER (clutch AND is_new) AS new_clutch_rows
    FROM contents
    GROUP BY game_id, eventnum
)
SELECT game_id, eventnum,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
         WHEN list_has_all(earlier, later) AND list_has_all(later, earlier) THEN 'recounted'
         ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN coalesce(array_to_string(list_filter(
        [
            'eventmsgtype', 'eventmsgactiontype', 'period', 'time_remaining', 'score_margin',
            'person1type', 'player1_id', 'player2_id', 'player3_id', 'homedescription', 'visitordescription'
        ],
        lambda name, place: list_sort(list_distinct([cells[place] FOR cells IN earlier]))
            != list_sort(list_distinct([cells[place] FOR cells IN later]))
    ), ','), '') END AS changed_columns,
    old_rows, new_rows, old_clutch_rows, new_clutch_rows
FROM sides
WHERE earlier IS DISTINCT FROM later
