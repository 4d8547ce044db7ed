WITH
-- include plans/sql/low_price.sql
reached AS (
    SELECT arm, period,
        EXISTS (
            FROM app_events AS e
            WHERE e.entity_id = m.entity_id AND kind = 'screen_visit'
                AND day BETWEEN first_day AND last_day
        ) AS visited,
        EXISTS (
            FROM subscriptions AS s
            WHERE s.entity_id = m.entity_id AND day BETWEEN first_day AND last_day
        ) AS bought
    FROM (SELECT *, unnest(['pre', 'post']) AS period FROM members) AS m
    JOIN periods USING (period)
)
SELECT arm, period, count(*) AS members,
    count(*) FILTER (visited) AS visitors, count(*) FILTER (bought) AS buyers
FROM reached
GROUP BY arm, period
