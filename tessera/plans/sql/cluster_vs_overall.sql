WITH sales AS (SELECT DISTINCT * FROM houses),
anchor AS (SELECT lat AS alat, long AS along FROM sales WHERE lat IS NOT NULL AND long IS NOT NULL ORDER BY price DESC, id, date LIMIT 1),
d AS (SELECT price, grade, yr_built,
             CASE WHEN lat IS NULL OR long IS NULL THEN NULL ELSE 6371 * acos(greatest(-1.0, least(1.0, sin(radians(alat)) * sin(radians(lat)) + cos(radians(alat)) * cos(radians(lat)) * cos(radians(long) - radians(along))))) END AS dist
      FROM sales, anchor),
s AS (SELECT 'overall' AS scope, * FROM d UNION ALL SELECT 'cluster', * FROM d WHERE dist < 10),
g AS (SELECT scope, grade, count(*) AS n FROM s GROUP BY 1, 2),
mg AS (SELECT scope, grade AS modal_grade FROM g
       QUALIFY row_number() OVER (PARTITION BY scope ORDER BY n DESC, grade) = 1)
SELECT s.scope, avg(price) AS mean_price, any_value(mg.modal_grade) AS modal_grade,
       median(CAST(yr_built AS DOUBLE)) AS median_yr_built, count(*) AS sales
FROM s JOIN mg ON mg.scope = s.scope GROUP BY s.scope
