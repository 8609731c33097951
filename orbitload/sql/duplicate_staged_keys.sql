-- Daily staging keys holding more than one row.
SELECT id, date,
       count(*) AS n_rows,
       count(DISTINCT run_id) AS n_runs,
       count(DISTINCT row(id, date, name, est_diameter_min, est_diameter_max, is_potentially_hazardous,
                          close_approach_date, velocity_kph, miss_distance_km, orbiting_body,
                          run_id, run_name, run_created_d)) = 1 AS identical
FROM stg_neo_daily
GROUP BY id, date
HAVING count(*) > 1
