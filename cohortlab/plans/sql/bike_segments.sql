bike_segments AS (
    SELECT DISTINCT entity_id, run_date, performance, consistency, gig_segment
    FROM segment_snapshots
    WHERE service = 'bike' AND service_mode = 'all'
),
