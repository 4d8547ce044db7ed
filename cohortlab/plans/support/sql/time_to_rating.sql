WITH
-- include plans/sql/app_log.sql
-- include plans/sql/rated_sessions.sql
SELECT count(*) AS pairs, count(*) FILTER (gap_s < 119) AS under_119,
    avg(gap_s) AS mean_s, stddev_samp(gap_s) AS stddev_s, min(gap_s) AS min_s,
    quantile_cont(gap_s, 0.05) AS p05, quantile_cont(gap_s, 0.10) AS p10,
    quantile_cont(gap_s, 0.15) AS p15, quantile_cont(gap_s, 0.20) AS p20,
    quantile_cont(gap_s, 0.25) AS p25, quantile_cont(gap_s, 0.30) AS p30,
    quantile_cont(gap_s, 0.40) AS p40, quantile_cont(gap_s, 0.50) AS p50,
    quantile_cont(gap_s, 0.70) AS p70, quantile_cont(gap_s, 0.75) AS p75,
    quantile_cont(gap_s, 0.80) AS p80, quantile_cont(gap_s, 0.85) AS p85,
    quantile_cont(gap_s, 0.90) AS p90, quantile_cont(gap_s, 0.95) AS p95,
    quantile_cont(gap_s, 0.99) AS p99, max(gap_s) AS max_s
FROM rated_sessions
