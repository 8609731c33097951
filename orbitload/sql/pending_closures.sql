-- Per closed run: ledger match, ledger status, closure variants, and whether a merge changes the ledger.
WITH variants AS (
    SELECT run_id, count(*) AS n_variants,
           min(run_status) AS s, min(run_message) AS m, min(records_inserted) AS r, min(run_end_ts) AS e
    FROM (SELECT DISTINCT * FROM run_closures) GROUP BY run_id
), ledger AS (
    SELECT DISTINCT run_id, run_status, run_message, records_inserted, run_end_ts FROM run_ledger
)
SELECT v.run_id,
       l.run_id IS NOT NULL AS in_ledger,
       l.run_status AS ledger_status,
       v.n_variants,
       coalesce(l.run_id IS NOT NULL AND v.n_variants = 1 AND (
           v.s IS DISTINCT FROM l.run_status OR v.r IS DISTINCT FROM l.records_inserted
           OR v.e IS DISTINCT FROM l.run_end_ts OR left(v.m, 200) IS DISTINCT FROM l.run_message), false) AS would_change
FROM variants v LEFT JOIN ledger l ON v.run_id = l.run_id
