WITH sales AS (SELECT DISTINCT * FROM houses),
anchor AS (SELECT lat AS alat, long AS along FROM sales WHERE lat IS NOT NULL AND long IS NOT NULL ORDER BY price DESC, id, date LIMIT 1),
d AS (SELECT price, yr_built, yr_renovated, grade,
             CASE WHEN lat IS NULL OR long IS NULL THEN NULL ELSE 6371 * acos(greatest(-1.0, least(1.0, sin(radians(alat)) * sin(radians(lat)) + cos(radians(alat)) * cos(radians(lat)) * cos(radians(long) - radians(along))))) END AS dist
      FROM sales, anchor),
m AS (SELECT 'price' AS group_column, CAST(price AS DOUBLE) AS group_value, dist, grade FROM d
      UNION ALL SELECT 'yr_built', CAST(yr_built AS DOUBLE), dist, grade FROM d
      UNION ALL SELECT 'yr_renovated', CAST(yr_renovated AS DOUBLE), dist, grade FROM d)
SELECT group_column, group_value, avg(dist) AS mean_distance, avg(grade) AS mean_grade,
       count(*) AS sales
FROM m WHERE group_value IS NOT NULL GROUP BY 1, 2
