WITH sales AS (SELECT DISTINCT * FROM houses),
anchor AS (SELECT lat AS alat, long AS along FROM sales WHERE lat IS NOT NULL AND long IS NOT NULL ORDER BY price, id, date LIMIT 1),
d AS (SELECT price, CASE WHEN lat IS NULL OR long IS NULL THEN NULL ELSE 6371 * acos(greatest(-1.0, least(1.0, sin(radians(alat)) * sin(radians(lat)) + cos(radians(alat)) * cos(radians(lat)) * cos(radians(long) - radians(along))))) END AS dist
      FROM sales, anchor)
SELECT CAST(CASE WHEN dist IS NULL THEN NULL WHEN dist < 20 THEN 1 WHEN dist < 40 THEN 2
                 WHEN dist < 60 THEN 3 ELSE 4 END AS INTEGER) AS band,
       avg(price) AS mean_price, count(*) AS sales
FROM d GROUP BY 1
