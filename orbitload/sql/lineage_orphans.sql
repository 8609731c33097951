-- Staged rows whose run id has no ledger row.
SELECT table_name, run_id, count(*) AS n_rows, min(run_created_d) AS first_created
FROM (SELECT 'stg_neo_daily' AS table_name, run_id, run_created_d FROM stg_neo_daily
      UNION ALL
      SELECT 'stg_neo_legacy', run_id, run_created_d FROM stg_neo_legacy) AS staged
WHERE NOT EXISTS (SELECT 1 FROM run_ledger l WHERE l.run_id = staged.run_id)
GROUP BY 1, 2
