WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * list_unique(words) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS failed
    FROM texts
),
orders AS (
    WITH RECURSIVE prefixes (filter_order) AS (
        SELECT ''
        UNION ALL
        SELECT filter_order || letter
        FROM prefixes, unnest(['A', 'B', 'C', 'D', 'E']) AS letters (letter)
        WHERE NOT contains(filter_order, letter)
    )
    SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM prefixes
    WHERE length(filter_order) = 5
),
walked AS (
    SELECT *, filter_order[step] AS letter,
        coalesce(list_position([contains(failed, filter_order[n]) FOR n IN range(1, 6)], true), 6)
            AS removed_at
    FROM (SELECT *, count(*) AS alike FROM judged GROUP BY ALL), orders
),
steps AS (
    SELECT part, filter_order, step,
        sum(if(removed_at > step, alike, 0))::BIGINT AS kept,
        sum(if(removed_at = step, alike, 0))::BIGINT AS removed,
        sum(if(removed_at < step AND contains(failed, letter), alike, 0))::BIGINT AS redundant,
        sum(if(failed = letter, alike, 0))::BIGINT AS unique_fails,
        sum(if(removed_at = step AND good, alike, 0))::BIGINT AS good_lost,
        sum(if(removed_at = step AND toxic, alike, 0))::BIGINT AS toxic_lost
    FROM walked
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM steps
