-- Logged records_inserted next to the rows each run left in staging.
WITH logged AS (
    SELECT DISTINCT run_id, run_name, run_status, records_inserted
    FROM run_ledger WHERE run_name IN ('NEO_DAILY_LOAD', 'NEO_LEGACY_LOAD')
), staged AS (
    SELECT run_id, count(*) AS n, min(run_name) AS run_name
    FROM (SELECT run_id, run_name FROM stg_neo_daily
          UNION ALL SELECT run_id, run_name FROM stg_neo_legacy)
    GROUP BY run_id
)
SELECT coalesce(l.run_id, s.run_id) AS run_id,
       CASE WHEN l.run_id IS NOT NULL THEN l.run_name ELSE s.run_name END AS run_name,
       l.run_status,
       l.records_inserted AS ledger_records,
       coalesce(s.n, 0) AS staged_rows,
       coalesce(s.n, 0) - l.records_inserted AS diff
FROM logged l FULL OUTER JOIN staged s ON l.run_id = s.run_id
