-- The 100 closest approaches, one candidate per (id, date).
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY miss_distance_km, id, date) AS INTEGER) AS rank,
           id, date, miss_distance_km
    FROM (SELECT id, date, min(miss_distance_km) AS miss_distance_km
          FROM stg_neo_daily WHERE id IS NOT NULL GROUP BY id, date)
) WHERE rank <= 100
