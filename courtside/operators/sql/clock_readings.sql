-- Every readable clock text, with the seconds it stands for.
SELECT DISTINCT printf(layout, minutes, seconds) AS time_remaining, (minutes * 60 + seconds)::INTEGER AS seconds_left
FROM (
    SELECT moment // 60 AS minutes, moment % 60 AS seconds, unnest(['%d:%02d', '%02d:%02d']) AS layout
    FROM range(100 * 60) AS moments (moment)
)
