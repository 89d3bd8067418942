-- The folders that hold a play file, what lies beside it, and the one a rebuild would read.
SELECT *,
    row_number() OVER (
        ORDER BY folder <> '', len(string_split(folder, '/')), NOT (has_games AND has_players), folder) = 1 AS chosen
FROM (
    SELECT array_to_string(segments[:-2], '/') AS folder,
        bool_or(segments[-1] = 'game.csv') AS has_games,
        bool_or(segments[-1] = 'common_player_info.csv') AS has_players,
        max(strlen(file_text)) FILTER (segments[-1] = 'play_by_play.csv') AS play_bytes
    FROM (SELECT string_split(file_path, '/') AS segments, file_text FROM delivery_files)
    GROUP BY folder
    HAVING play_bytes IS NOT NULL
)
