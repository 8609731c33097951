-- Runs IN PROGRESS for more than 12 hours at 2026-07-01 00:00.
SELECT DISTINCT run_id, run_name, run_start_ts,
       (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(run_start_ts)) / 3600000000.0 AS age_hours
FROM run_ledger
WHERE run_status = 'IN PROGRESS' AND run_start_ts < TIMESTAMP '2026-06-30 12:00:00'
