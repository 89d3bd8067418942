-- Per keyword and event code: hits, non-hits, unknowns, and hits that lie only inside a longer word.
-- uses: plays_load
SELECT ltrim(needle) AS keyword, eventmsgtype,
    count(*) FILTER (hit) AS hits,
    count(*) FILTER (NOT hit) AS non_hits,
    count(*) FILTER (hit IS NULL) AS unknowns,
    count(*) FILTER (hit AND NOT list_contains(words, ltrim(needle))) AS inside_word
FROM (
    SELECT *, contains(lower(homedescription), needle) OR contains(lower(visitordescription), needle) AS hit
    FROM (
        SELECT *,
            string_split(
                lower(regexp_replace(concat(homedescription, ' ', visitordescription), '[^A-Za-z0-9]', ' ', 'g')),
                ' ') AS words,
            unnest(['miss', '3pt', 'rebound', ' ast', 'steal', 'block']) AS needle
        FROM plays_load
    )
)
GROUP BY needle, eventmsgtype
