-- The tertiles and quartiles of totals (entity_id, measure, total). An edge is kept multiplied by
-- the number of buckets q, so that it stays an exact decimal.
sorted AS (
    SELECT measure, list(total ORDER BY total) AS v, count(*) - 1 AS last FROM totals GROUP BY ALL
),
edges AS (
    SELECT measure, q, v[1] AS lowest, v[1] = v[-1] AS constant, i * last % q AS weight,
        v[i * last // q + 1] * (q - weight) + coalesce(v[i * last // q + 2] * weight, 0) AS edge
    FROM (SELECT *, unnest([3, 3, 4, 4, 4]) AS q, unnest([1, 2, 1, 2, 3]) AS i FROM sorted)
),
buckets AS (
    SELECT entity_id, measure, total, q, constant,
        count(*) FILTER (edge < total * q) AS bucket,
        count(DISTINCT edge) FILTER (edge < total * q AND edge > lowest * q) AS merged_bucket
    FROM totals JOIN edges USING (measure)
    GROUP BY ALL
),
