-- Runs, records and start span per load name and status, copies counted once.
SELECT run_name, run_status,
       count(DISTINCT run_id) AS n_runs,
       sum(records_inserted) AS total_records,
       min(run_start_ts) AS first_start,
       max(run_start_ts) AS last_start
FROM (SELECT DISTINCT * FROM run_ledger)
GROUP BY run_name, run_status
