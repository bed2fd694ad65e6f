WITH sales AS (SELECT DISTINCT * FROM houses),
d AS (SELECT strftime(try_strptime(date, '%Y%m%dT%H%M%S'), '%Y-%m') AS month, price FROM sales
      WHERE regexp_full_match(date, '[0-9]{8}T000000'))
SELECT month, count(*) AS sales, avg(price) AS mean_price, median(price) AS median_price
FROM d WHERE month IS NOT NULL GROUP BY month
