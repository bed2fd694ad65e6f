WITH sales AS (SELECT DISTINCT * FROM houses),
anchor AS (SELECT lat AS alat, long AS along FROM sales WHERE lat IS NOT NULL AND long IS NOT NULL ORDER BY price, id, date LIMIT 1),
d AS (SELECT id, date, price,
             CASE WHEN lat IS NULL OR long IS NULL THEN NULL ELSE 6371 * acos(greatest(-1.0, least(1.0, sin(radians(alat)) * sin(radians(lat)) + cos(radians(alat)) * cos(radians(lat)) * cos(radians(long) - radians(along))))) END AS dist
      FROM sales, anchor),
k AS (SELECT *, row_number() OVER (ORDER BY dist DESC, id, date) AS pos,
             count(*) OVER () AS n
      FROM d WHERE dist IS NOT NULL)
SELECT CASE WHEN pos <= n // 2 THEN 'farther' ELSE 'nearer' END AS half,
       avg(price) AS mean_price, count(*) AS sales
FROM k GROUP BY 1
