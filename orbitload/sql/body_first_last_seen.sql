-- First and last staged day, distinct days and rows per body.
SELECT id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS n_days, count(*) AS n_rows
FROM stg_neo_daily
WHERE id IS NOT NULL
GROUP BY id
