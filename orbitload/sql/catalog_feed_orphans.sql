-- Bodies in daily staging that catalogue staging does not hold.
SELECT id, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM stg_neo_daily d
WHERE id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_neo_legacy c WHERE c.id = d.id)
GROUP BY id
