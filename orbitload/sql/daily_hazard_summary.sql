-- Rows, bodies, hazardous bodies and closest miss per day.
SELECT date,
       count(*) AS n_rows,
       count(DISTINCT id) AS n_bodies,
       count(DISTINCT CASE WHEN is_potentially_hazardous THEN id END) AS n_hazardous,
       min(miss_distance_km) AS min_miss_km
FROM stg_neo_daily
GROUP BY date
