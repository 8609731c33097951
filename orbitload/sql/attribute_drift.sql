-- Bodies staged under more than one name.
SELECT id, count(DISTINCT name) AS n_names, list_sort(list(DISTINCT name)) AS names
FROM stg_neo_daily
WHERE id IS NOT NULL AND name IS NOT NULL
GROUP BY id
HAVING count(DISTINCT name) > 1
