WITH
-- include plans/readout/sql/steps/adoption.sql
counts AS (
    SELECT arm, city, bought_before, count(*) AS base,
        count(*) FILTER (o.visited) AS visited,
        count(*) FILTER (o.purchased) AS purchased,
        count(*) FILTER (o.confirmed) AS confirmed
    FROM outcomes AS o
    GROUP BY arm, city, bought_before
)
SELECT *, 100 * purchased / base AS purchased_pct, 100 * confirmed / base AS confirmed_pct,
    100 * confirmed / nullif(visited, 0) AS confirmed_of_visited_pct
FROM counts
