WITH sales AS (SELECT DISTINCT * FROM houses),
anchor AS (SELECT lat AS alat, long AS along FROM sales WHERE lat IS NOT NULL AND long IS NOT NULL ORDER BY price DESC, id, date LIMIT 1),
d AS (SELECT id, date, price,
             CASE WHEN lat IS NULL OR long IS NULL THEN NULL ELSE 6371 * acos(greatest(-1.0, least(1.0, sin(radians(alat)) * sin(radians(lat)) + cos(radians(alat)) * cos(radians(lat)) * cos(radians(long) - radians(along))))) END AS distance_km
      FROM sales, anchor)
SELECT id, date, price, distance_km FROM d WHERE distance_km < 10
