-- The players without a name, and the surname that most of their rebounds are logged under.
-- uses: plays_load, players_load
WITH unnamed AS (
    SELECT player1_id AS player_id, eventmsgtype, if(person1type = 4, homedescription, visitordescription) AS own
    FROM plays_load ANTI JOIN players_load ON person_id = player1_id AND player_name_full IS NOT NULL
    WHERE person1type IN (4, 5) AND player1_id <> 0
),
favourites AS (
    SELECT player_id, left(own, -8) AS recovered_name, count(*) AS votes
    FROM unnamed
    WHERE eventmsgtype = 4 AND own LIKE '_% REBOUND'
    GROUP BY player_id, recovered_name
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY votes DESC, recovered_name) = 1
)
SELECT player_id, count(*) AS plays, recovered_name, coalesce(votes, 0) AS votes
FROM unnamed LEFT JOIN favourites USING (player_id)
GROUP BY ALL
