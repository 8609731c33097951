-- Count, mean, lower median and longest duration of finished runs per load name.
WITH finished AS (
    SELECT DISTINCT * FROM run_ledger WHERE run_start_ts IS NOT NULL AND run_end_ts IS NOT NULL
), d AS (
    SELECT run_name, (epoch_us(run_end_ts) - epoch_us(run_start_ts)) / 1000000.0 AS s FROM finished
), ranked AS (
    SELECT run_name, s,
           row_number() OVER (PARTITION BY run_name ORDER BY s) AS rn,
           count(*) OVER (PARTITION BY run_name) AS n
    FROM d
)
SELECT run_name, count(*) AS n_runs, avg(s) AS mean_seconds,
       min(CASE WHEN rn = ceil(n / 2.0) THEN s END) AS median_seconds,
       max(s) AS max_seconds
FROM ranked
GROUP BY run_name
