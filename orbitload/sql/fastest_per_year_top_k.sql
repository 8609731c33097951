-- The 10 fastest approaches per calendar year, one candidate per (id, date).
SELECT * FROM (
    SELECT CAST(year(date) AS INTEGER) AS year,
           CAST(row_number() OVER (PARTITION BY year(date) ORDER BY velocity_kph DESC, id, date) AS INTEGER) AS rank,
           id, date, velocity_kph
    FROM (SELECT id, date, max(velocity_kph) AS velocity_kph
          FROM stg_neo_daily WHERE id IS NOT NULL GROUP BY id, date)
) WHERE rank <= 10
