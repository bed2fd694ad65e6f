WITH firsts AS (SELECT id, lat, long FROM houses
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY date) = 1),
ids AS (SELECT DISTINCT id FROM houses WHERE id IS NOT NULL),
pairs AS (SELECT id AS id_a, lead(id) OVER (ORDER BY id) AS id_b FROM ids)
SELECT p.id_a, p.id_b,
       CASE WHEN a.lat IS NULL OR a.long IS NULL OR b.lat IS NULL OR b.long IS NULL THEN NULL
            ELSE 6371 * acos(greatest(-1.0, least(1.0, sin(radians(a.lat)) * sin(radians(b.lat))
              + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(b.long) - radians(a.long)))))
       END AS distance_km
FROM pairs p LEFT JOIN firsts a ON a.id = p.id_a LEFT JOIN firsts b ON b.id = p.id_b
