-- Each credited play once for every distinct person it credits, with what that person earns from it.
-- uses: credited_plays
SELECT game_id, season_year, clutch, person AS player_id,
    if(acts, side, NULL) AS side,
    if(acts, points, 0) AS points, if(acts, fgm, 0) AS fgm, if(acts, fga, 0) AS fga,
    if(acts, ftm, 0) AS ftm, if(acts, fta, 0) AS fta,
    if(acts, rebound, 0) AS rebounds, if(acts, turnover, 0) AS turnovers, if(acts, foul, 0) AS fouls,
    if(person = assist_by, 1, 0) AS assists, if(person = steal_by, 1, 0) AS steals,
    if(person = block_by, 1, 0) AS blocks
FROM (
    SELECT *, person = player_id AS acts
    FROM (SELECT *, unnest(list_distinct([player_id, assist_by, steal_by, block_by])) AS person FROM credited_plays)
)
