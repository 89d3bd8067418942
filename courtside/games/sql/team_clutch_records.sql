-- Each team's season record, overall and in games with a clutch play.
-- uses: credited_plays, game_register
WITH appearances AS (
    SELECT game_id, season_year,
        unnest(['home', 'away']) AS own_side,
        unnest([team_id_home, team_id_away]) AS team_id,
        unnest([home_won, NOT home_won]) AS won
    FROM game_register
    WHERE season_year IS NOT NULL AND home_won IS NOT NULL AND team_id_home <> team_id_away
)
SELECT a.season_year, team_id,
    count(DISTINCT a.game_id) AS games, count(DISTINCT a.game_id) FILTER (won) AS wins,
    count(DISTINCT p.game_id) AS clutch_games, count(DISTINCT p.game_id) FILTER (won) AS clutch_wins,
    coalesce(sum(points) FILTER (side = own_side), 0)::BIGINT AS clutch_points_for,
    coalesce(sum(points) FILTER (side <> own_side), 0)::BIGINT AS clutch_points_against,
    clutch_wins / nullif(clutch_games, 0) AS clutch_win_pct
FROM appearances AS a LEFT JOIN credited_plays AS p ON p.game_id = a.game_id AND p.clutch
GROUP BY a.season_year, team_id
