WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
item_windows AS (
    SELECT id AS item_id, least(10, len(words)) AS span,
           unnest([array_to_string(words[i:i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
),
document_windows AS (
    SELECT id, span, unnest(range(1, len(words) - span + 2)) AS place,
           unnest([array_to_string(words[i:i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT span FROM item_windows) WHERE NOT is_item
),
hits AS (SELECT id, item_id, unnest(range(place, place + span)) AS word FROM document_windows JOIN item_windows USING (span, phrase))
SELECT id AS doc_id, max(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
