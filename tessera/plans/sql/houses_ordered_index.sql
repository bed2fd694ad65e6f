WITH sales AS (SELECT DISTINCT * FROM houses)
SELECT id, date, price, row_number() OVER (ORDER BY price, id, date) AS position FROM sales
