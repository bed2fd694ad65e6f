WITH sales AS (SELECT DISTINCT * FROM houses)
SELECT count(*) FILTER (WHERE bedrooms < 3) * 100.0 / count(*) AS below_pct,
       count(*) FILTER (WHERE bedrooms > 3) * 100.0 / count(*) AS above_pct,
       count(*) AS sales
FROM sales WHERE bedrooms IS NOT NULL
