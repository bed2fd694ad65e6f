WITH sales AS (SELECT DISTINCT * FROM houses)
SELECT zipcode, count(*) AS sales, count(*) * 100.0 / (SELECT count(*) FROM sales) AS share_pct
FROM sales GROUP BY zipcode ORDER BY sales DESC, zipcode
