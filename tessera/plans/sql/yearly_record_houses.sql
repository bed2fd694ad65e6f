WITH sales AS (SELECT DISTINCT * FROM houses),
m AS (SELECT yr_built, 'price' AS measure, id, date, CAST(price AS DOUBLE) AS value FROM sales
      UNION ALL SELECT yr_built, 'bedrooms', id, date, CAST(bedrooms AS DOUBLE) FROM sales
      UNION ALL SELECT yr_built, 'bathrooms', id, date, bathrooms FROM sales
      UNION ALL SELECT yr_built, 'floors', id, date, floors FROM sales)
SELECT yr_built, measure, id, value FROM m
WHERE yr_built BETWEEN 2000 AND 2015 AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY yr_built, measure ORDER BY value DESC, id, date) = 1
