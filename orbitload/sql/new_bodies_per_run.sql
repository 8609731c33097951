-- Bodies each run staged first, next to all rows it staged.
WITH ranked AS (
    SELECT id, run_id,
           row_number() OVER (PARTITION BY id ORDER BY run_created_d, run_id) AS rn
    FROM stg_neo_daily
    WHERE id IS NOT NULL
), firsts AS (
    SELECT run_id, count(*) AS n FROM ranked WHERE rn = 1 GROUP BY run_id
), runs AS (
    SELECT run_id, count(*) AS n_rows, min(run_created_d) AS run_created_d
    FROM stg_neo_daily GROUP BY run_id
)
SELECT runs.run_id, coalesce(firsts.n, 0) AS n_new_bodies, runs.n_rows, runs.run_created_d
FROM runs LEFT JOIN firsts ON runs.run_id = firsts.run_id
