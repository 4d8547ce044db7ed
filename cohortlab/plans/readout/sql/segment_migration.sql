WITH
-- include plans/sql/bike_segments.sql
labelled AS (
    SELECT entity_id, run_date,
        if(performance IN ('low', 'mid', 'high', 'top'), performance, 'other') AS label
    FROM bike_segments
),
moves AS (
    SELECT coalesce(earlier.label, 'absent') AS from_segment,
        coalesce(later.label, 'absent') AS target
    FROM (FROM labelled WHERE run_date = '2025-01-07') AS earlier
    FULL JOIN (FROM labelled WHERE run_date = '2025-02-25') AS later USING (entity_id)
)
SELECT from_segment,
    count(*) FILTER (target = 'low') AS to_low,
    count(*) FILTER (target = 'mid') AS to_mid,
    count(*) FILTER (target = 'high') AS to_high,
    count(*) FILTER (target = 'top') AS to_top,
    count(*) FILTER (target = 'other') AS to_other,
    count(*) FILTER (target = 'absent') AS to_absent,
    count(*) AS entities,
    count(*) / (SELECT count(*) FROM moves) AS share
FROM moves
GROUP BY from_segment
