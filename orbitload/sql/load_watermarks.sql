-- Last successful end, successful runs and all runs per load name.
SELECT run_name,
       max(CASE WHEN run_status = 'SUCCESS' THEN run_end_ts END) AS last_success_end,
       count(DISTINCT CASE WHEN run_status = 'SUCCESS' THEN run_id END) AS n_success,
       count(DISTINCT run_id) AS n_runs
FROM run_ledger
GROUP BY run_name
