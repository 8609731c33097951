-- Hours from the end of each day to its first staged rows.
SELECT date,
       min(run_created_d) AS first_staged,
       (epoch_us(min(run_created_d)) - epoch_us(CAST(date + 1 AS TIMESTAMP))) / 3600000000.0 AS lag_hours,
       count(DISTINCT run_id) AS n_runs
FROM stg_neo_daily
GROUP BY date
