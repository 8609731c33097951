-- One row per (id, date): the row staged first, remaining columns as tie-breakers.
SELECT id, date, name, est_diameter_min, est_diameter_max, is_potentially_hazardous, close_approach_date,
       velocity_kph, miss_distance_km, orbiting_body, run_id, run_name, run_created_d
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id, date
        ORDER BY run_created_d, run_id, id NULLS LAST, date NULLS LAST, name NULLS LAST,
                 est_diameter_min NULLS LAST, est_diameter_max NULLS LAST, is_potentially_hazardous NULLS LAST,
                 close_approach_date NULLS LAST, velocity_kph NULLS LAST, miss_distance_km NULLS LAST,
                 orbiting_body NULLS LAST, run_name NULLS LAST) AS rn
    FROM stg_neo_daily
) WHERE rn = 1
