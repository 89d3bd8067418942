-- The failures of fifteen checks on the keys and values of the sources.
-- uses: standard_plays, plays_load, standard_games, games_load, players_load, clock_readings
WITH key_versions AS (
    SELECT 'play_by_play' AS table_name, game_id IS NOT NULL AND eventnum IS NOT NULL AS complete,
        count(*) AS copies, count(DISTINCT p) AS versions
    FROM plays_load AS p GROUP BY game_id, eventnum
    UNION ALL
    SELECT 'games', game_id IS NOT NULL, count(*), count(DISTINCT (season_id, game_date, team_id_home, team_id_away))
    FROM standard_games GROUP BY game_id
    UNION ALL
    SELECT 'players', person_id IS NOT NULL, count(*), count(DISTINCT coalesce(display_first_last, ''))
    FROM players GROUP BY person_id
),
totals AS (
    SELECT table_name,
        coalesce(sum(copies), 0) AS total_rows,
        coalesce(sum(copies) FILTER (NOT complete), 0) AS null_key,
        coalesce(sum(copies - 1) FILTER (complete), 0) AS repeated_key,
        count(*) FILTER (complete AND versions > 1) AS conflicting_key
    FROM (VALUES ('play_by_play'), ('games'), ('players')) AS sources (table_name)
    LEFT JOIN key_versions USING (table_name)
    GROUP BY table_name
),
checks (table_name, check_name, failures) AS (
    SELECT table_name, 'null_key', null_key FROM totals
    UNION ALL SELECT table_name, 'repeated_key', repeated_key FROM totals
    UNION ALL SELECT table_name, 'conflicting_key', conflicting_key FROM totals
    UNION ALL SELECT 'play_by_play', 'unknown_game', count(game_id) FROM plays_load ANTI JOIN games_load USING (game_id)
    UNION ALL SELECT 'play_by_play', 'unknown_player', count(nullif(player1_id, 0))
        FROM plays_load ANTI JOIN players_load ON person_id = player1_id
    UNION ALL SELECT 'play_by_play', 'bad_clock', count(*)
        FROM plays_load ANTI JOIN clock_readings USING (time_remaining)
    UNION ALL SELECT 'play_by_play', 'bad_margin',
        count(nullif(scoremargin, '')) - (SELECT count(score_margin) FROM standard_plays) FROM play_by_play
    UNION ALL SELECT 'games', 'no_plays', count(DISTINCT game_id) FROM games_load ANTI JOIN plays_load USING (game_id)
    UNION ALL SELECT 'players', 'no_name', count(*) FROM players WHERE coalesce(display_first_last, '') = ''
)
SELECT table_name, check_name, failures::BIGINT AS failures, total_rows::BIGINT AS total_rows
FROM checks JOIN totals USING (table_name)
