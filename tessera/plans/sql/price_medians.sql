WITH sales AS (SELECT DISTINCT * FROM houses),
s AS (SELECT list_sort(list(price)) AS v, count(*) AS n FROM sales WHERE price IS NOT NULL)
SELECT CASE WHEN n % 2 = 1 THEN v[(n - 1) // 2 + 1] ELSE (v[n // 2] + v[n // 2 + 1]) / 2 END
         AS median_price,
       v[n // 2 + 1] AS upper_median_price
FROM s
