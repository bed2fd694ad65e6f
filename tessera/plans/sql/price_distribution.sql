WITH sales AS (SELECT DISTINCT * FROM houses)
SELECT min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
       median(price) AS median_price, count(*) FILTER (WHERE price < 1000000) AS below_threshold,
       count(*) FILTER (WHERE price >= 1000000) AS from_threshold, count(*) AS sales
FROM sales
