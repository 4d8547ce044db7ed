WITH
calendar AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS place,
        lead(run_date) OVER (ORDER BY run_date) AS next_run
    FROM segment_snapshots
    GROUP BY run_date
),
stretches AS (
    SELECT *,
        place - dense_rank() OVER (
            PARTITION BY entity_id, service, service_mode, performance, consistency, gig_segment
            ORDER BY place
        ) AS stretch
    FROM segment_snapshots
    JOIN calendar USING (run_date)
)
SELECT entity_id, service, service_mode, min(run_date) AS valid_from,
    last(next_run ORDER BY place) AS valid_to, performance, consistency, gig_segment,
    count(DISTINCT run_date) AS runs
FROM stretches
GROUP BY entity_id, service, service_mode, performance, consistency, gig_segment, stretch
