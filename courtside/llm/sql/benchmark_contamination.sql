-- Every run of document words is compared with every window of the benchmark.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_starts AS (
    SELECT id, words, least(len(words), 10) AS width, unnest(range(1, len(words) - least(len(words), 10) + 2)) AS first
    FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT DISTINCT id AS item_id, width, array_to_string(words[first:first + width - 1], ' ') AS phrase
    FROM item_starts
), numbered AS (
    SELECT id AS doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded WHERE NOT is_item
), runs AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM numbered
), phrases AS (
    SELECT doc_id, place, array_to_string(run[:unnest((SELECT list(DISTINCT width) FROM windows))], ' ') AS phrase
    FROM runs
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
    FROM phrases JOIN windows USING (phrase)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals ON id = totals.doc_id
WHERE NOT is_item
