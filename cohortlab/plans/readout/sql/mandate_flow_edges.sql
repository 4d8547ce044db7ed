WITH
-- include plans/sql/mandates.sql
-- Each entity's history as one letter per status.
histories AS (
    SELECT string_agg(
        CASE status WHEN 'active' THEN 'a' WHEN 'revoked' THEN 'r' WHEN 'initiated' THEN 'i'
            ELSE 'x'
        END, '' ORDER BY epoch_ms, event_id
    ) AS history
    FROM mandates
    WHERE status IS NOT NULL
    GROUP BY entity_id
),
journeys AS (
    SELECT history LIKE '%a%' AS activated, history LIKE '%a%r%' AS revoked,
        history LIKE '%a%r%i%' AS recreated,
        CASE history[-1] WHEN 'a' THEN 'now_active' WHEN 'r' THEN 'now_revoked' ELSE 'failed' END
            AS ending
    FROM histories
),
steps (source, target) AS (
    SELECT 'initiated', if(activated, 'activated', 'failed') FROM journeys
    UNION ALL SELECT 'activated', 'revoked' FROM journeys WHERE revoked
    UNION ALL SELECT 'revoked', 'recreated' FROM journeys WHERE recreated
    UNION ALL SELECT 'activated', ending FROM journeys WHERE activated AND NOT recreated
    UNION ALL SELECT 'revoked', ending FROM journeys WHERE revoked AND NOT recreated
    UNION ALL SELECT 'recreated', ending FROM journeys WHERE recreated
),
edges (source, target) AS (
    VALUES ('initiated', 'activated'), ('initiated', 'failed'), ('activated', 'revoked'),
        ('activated', 'now_active'), ('revoked', 'recreated'), ('revoked', 'now_revoked'),
        ('revoked', 'failed'), ('recreated', 'now_active'), ('recreated', 'now_revoked'),
        ('recreated', 'failed')
)
SELECT edges.source, edges.target, count(steps.source) AS entities
FROM edges LEFT JOIN steps ON steps.source = edges.source AND steps.target = edges.target
GROUP BY ALL
