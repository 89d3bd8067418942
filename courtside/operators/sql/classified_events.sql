-- The cleaned plays with their three-valued flags and their points.
-- uses: cleaned_plays
SELECT
    *,
    homedescription ILIKE '%miss%' OR visitordescription ILIKE '%miss%' AS is_miss,
    homedescription ILIKE '%3pt%' OR visitordescription ILIKE '%3pt%' AS is_three,
    (eventmsgtype = 1)::INTEGER AS fg_make,
    (eventmsgtype = 2)::INTEGER AS fg_miss,
    (eventmsgtype = 3 AND NOT is_miss)::INTEGER AS ft_make,
    (eventmsgtype = 3 AND is_miss)::INTEGER AS ft_miss,
    CASE WHEN fg_make = 1 AND is_three THEN 3 WHEN fg_make = 1 THEN 2 WHEN ft_make = 1 THEN 1 ELSE 0 END AS points,
    (homedescription ILIKE '%rebound%' OR visitordescription ILIKE '%rebound%')::INTEGER AS rebound,
    (homedescription ILIKE '% ast%' OR visitordescription ILIKE '% ast%')::INTEGER AS assist,
    (homedescription ILIKE '%steal%' OR visitordescription ILIKE '%steal%')::INTEGER AS steal,
    (homedescription ILIKE '%block%' OR visitordescription ILIKE '%block%')::INTEGER AS block,
    (eventmsgtype = 5)::INTEGER AS turnover,
    (eventmsgtype = 6)::INTEGER AS foul
FROM cleaned_plays
