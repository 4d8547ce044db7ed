WITH
-- include plans/sql/app_log.sql
by_kind AS (
    SELECT city, kind, count(*) AS n, count(DISTINCT entity_id) AS entities,
        count(*) FILTER ((props ->> 'csat') = 'satisfied') AS happy,
        count(*) FILTER ((props ->> 'csat') = 'not_satisfied') AS unhappy,
        count(*) FILTER ((props ->> 'csat') = '') AS blank
    FROM app_log
    WHERE entity_id IS NOT NULL AND city IS NOT NULL
    GROUP BY city, kind
)
SELECT s.city, s.n AS bot_starts, b.n AS bot_ratings, b.happy AS bot_satisfied,
    b.unhappy AS bot_not_satisfied, b.blank AS bot_blank, c.n AS calls, e.n AS call_ratings,
    e.entities AS call_raters, e.happy AS call_satisfied, e.unhappy AS call_not_satisfied,
    e.blank AS call_blank
FROM by_kind AS s
LEFT JOIN by_kind AS b ON b.city = s.city AND b.kind = 'bot_rating'
LEFT JOIN by_kind AS c ON c.city = s.city AND c.kind = 'call_request'
LEFT JOIN by_kind AS e ON e.city = s.city AND e.kind = 'bot_escalation'
WHERE s.kind = 'bot_start'
