-- Bodies flagged potentially hazardous: days seen, closest approach and its earliest day, top speed.
SELECT id,
       count(DISTINCT date) AS n_days,
       min(miss_distance_km) AS closest_km,
       min(date) FILTER (WHERE miss_distance_km = closest) AS closest_date,
       max(velocity_kph) AS max_velocity_kph
FROM (SELECT *, min(miss_distance_km) OVER (PARTITION BY id) AS closest
      FROM stg_neo_daily WHERE is_potentially_hazardous AND id IS NOT NULL)
GROUP BY id
