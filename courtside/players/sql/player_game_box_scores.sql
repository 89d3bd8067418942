-- Each player's box score in each game, with its clutch share.
-- uses: play_participants
SELECT game_id, player_id, season_year,
    CASE WHEN count(side) > 0 THEN if(2 * count(*) FILTER (side = 'home') >= count(side), 'home', 'away') END AS side,
    sum(COLUMNS('^(points|fgm|fga|ftm|fta|rebounds|turnovers|fouls|assists|steals|blocks)$'))::BIGINT,
    sum(if(clutch, points, 0))::BIGINT AS clutch_points,
    sum(if(clutch, fga + fta + turnovers, 0))::BIGINT AS clutch_possessions
FROM play_participants
GROUP BY game_id, player_id, season_year
