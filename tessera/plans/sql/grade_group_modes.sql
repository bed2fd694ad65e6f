WITH sales AS (SELECT DISTINCT * FROM houses),
m AS (SELECT grade, 'bedrooms' AS column_name, CAST(bedrooms AS DOUBLE) AS v FROM sales
      UNION ALL SELECT grade, 'bathrooms', bathrooms FROM sales
      UNION ALL SELECT grade, 'floors', floors FROM sales),
c AS (SELECT grade, column_name, v, count(*) AS n FROM m WHERE v IS NOT NULL GROUP BY 1, 2, 3)
SELECT grade, column_name, v AS mode_value, n AS occurrences FROM c
QUALIFY n = max(n) OVER (PARTITION BY grade, column_name)
