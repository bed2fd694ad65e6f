WITH sales AS (SELECT DISTINCT * FROM houses),
m AS (SELECT 'price' AS column_name, CAST(price AS DOUBLE) AS v FROM sales
      UNION ALL SELECT 'bedrooms', CAST(bedrooms AS DOUBLE) FROM sales
      UNION ALL SELECT 'bathrooms', bathrooms FROM sales
      UNION ALL SELECT 'floors', floors FROM sales
      UNION ALL SELECT 'grade', CAST(grade AS DOUBLE) FROM sales),
c AS (SELECT column_name, v, count(*) AS n FROM m WHERE v IS NOT NULL GROUP BY 1, 2)
SELECT column_name, v AS mode_value, n AS occurrences FROM c
QUALIFY n = max(n) OVER (PARTITION BY column_name)
