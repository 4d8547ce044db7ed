-- The columns of licence_scan that follow from the three plain licence names.
WITH
worded AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM worded
),
named AS (
    SELECT doc_id, place,
        CASE
            WHEN word IN ('mit', 'apache') AND lead(word) OVER along = 'license' THEN word
            WHEN word = 'general' AND lead(word) OVER along = 'public'
                AND lead(word, 2) OVER along = 'license' THEN 'gpl'
        END AS label
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word,
    max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents
LEFT JOIN named USING (doc_id)
GROUP BY doc_id
