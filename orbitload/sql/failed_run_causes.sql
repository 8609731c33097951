-- Failed runs per load name and error class (message text before the first colon, trimmed).
SELECT run_name,
       regexp_replace(split_part(run_message, ':', 1), '^\s+|\s+$', '', 'g') AS error_class,
       count(DISTINCT run_id) AS n_runs,
       max(run_end_ts) AS last_end
FROM (SELECT DISTINCT * FROM run_ledger)
WHERE run_status = 'FAILED'
GROUP BY 1, 2
