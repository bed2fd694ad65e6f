WITH sales AS (SELECT DISTINCT * FROM houses)
SELECT id, date, price FROM sales WHERE price > (SELECT avg(price) FROM sales)
