-- Approach counts and speeds per month and orbiting body.
SELECT CAST(date_trunc('month', date) AS DATE) AS month, orbiting_body,
       count(*) AS n_rows,
       count(DISTINCT id) AS n_bodies,
       avg(velocity_kph) AS avg_velocity_kph,
       max(velocity_kph) AS max_velocity_kph
FROM stg_neo_daily
GROUP BY 1, 2
