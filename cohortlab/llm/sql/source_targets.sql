-- The columns of source_mix that do not depend on the rounding into copies.
WITH
sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized
    GROUP BY source
),
-- The words per unit of weight if just the sources that fill up sooner were full.
levels AS (
    SELECT *,
        (1.5::DOUBLE * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))
            / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources
    WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
    least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized
JOIN levels ON sized.source IS NOT DISTINCT FROM levels.source
