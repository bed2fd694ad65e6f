WITH sales AS (SELECT DISTINCT * FROM houses),
c AS (SELECT bedrooms, bathrooms, count(*) AS sales FROM sales
      WHERE bedrooms IS NOT NULL AND bathrooms IS NOT NULL GROUP BY 1, 2)
SELECT bedrooms, bathrooms, sales,
       sales * 100.0 / sum(sales) OVER (PARTITION BY bedrooms) AS share_pct
FROM c
